"""Central configuration for cleaning rules and analysis thresholds."""

from dataclasses import dataclass
from datetime import timedelta

from reelstrata.functions.ranges import Bands, Bounds


@dataclass(frozen=True)
class Settings:
    """Title type filter, valid value ranges and minimum sample sizes.

    Attributes:
        film_type: The title type to keep, matched exactly.
        first_year: The earliest valid release year.
        as_of_year: The catalogue's reference year; films may be announced one year ahead of it.
            Configured rather than read from the system clock so that reruns are reproducible.
        runtimes: Valid runtime range, in minutes.
        ratings: Valid rating range.
        votes: Valid vote count range.
        strict_numbers: Fail on an unparseable number instead of converting it to null.
        vote_floor: Minimum votes for a film to be *relevant*; ratings with fewer are mostly noise.
        min_genre_films: Minimum number of films for a genre's mean to be reported.
        prolific_films: Minimum number of relevant films for a director to be *prolific*.
        listed_directors: Number of top prolific directors to list.
        runtime_bands: Buckets used to report runtimes.
        vote_bands: Vote count buckets used to report popularity.
        max_delay: Maximum arrival delay for a feed row to be considered *timely*.
    """

    film_type: str = "movie"
    first_year: int = 1874
    as_of_year: int = 2026
    runtimes: Bounds = Bounds(1, 800)
    ratings: Bounds = Bounds(0, 10)
    votes: Bounds = Bounds(0)
    strict_numbers: bool = False
    vote_floor: int = 1000
    min_genre_films: int = 50
    prolific_films: int = 5
    listed_directors: int = 15
    runtime_bands: Bands = Bands(
        edges=(60, 90, 120, 150),
        labels=("< 60 min", "60–89 min", "90–119 min", "120–149 min", "150+ min"),
    )
    vote_bands: Bands = Bands(
        edges=(1000, 10_000, 100_000),
        labels=("< 1k", "1k–10k", "10k–100k", "100k+"),
    )
    max_delay: timedelta = timedelta(days=7)

    @property
    def years(self) -> Bounds:
        """The valid release year range."""
        return Bounds(self.first_year, self.as_of_year + 1)


DEFAULTS = Settings()
