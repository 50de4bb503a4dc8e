"""Incremental updates to the five gold tables from both feeds, without reprocessing the dumps."""

from functools import partial

from pyspark.sql import DataFrame

from reelstrata.incremental import events
from reelstrata.incremental.live_tables import LAYER, LiveRatings, LiveTitles
from reelstrata.operators.joins import filter_by_keys, lookup
from reelstrata.plans import gold, silver
from reelstrata.plans.layers import BRONZE, GOLD, SILVER, get_next_run_number
from reelstrata.session import run_concurrently
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.scratch import ScratchTable
from reelstrata.sources.warehouse import Warehouse


class IncrementalStarSchema:
    """Applies catalogue edits and rating updates to the stored star schema.

    Each batch recomputes the rows for the affected titles and their directors. All other rows
    are copied bucket by bucket into the next gold run, which is published once all five tables
    are written. This keeps gold as plain Parquet that any reader can use.

    Batches are based on a single silver run. Batch IDs restart at 1 after a full refresh.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        self._warehouse = warehouse
        self._settings = settings
        silver_tables = SILVER.read(warehouse)
        self.name = f"star_{SILVER.finished_runs(warehouse)[0][0].number}"
        self._names = silver_tables["names"]
        self._crew = BRONZE.read(warehouse)["title_crew"]
        self._titles, self._ratings = run_concurrently(
            warehouse.spark,
            [
                lambda: LiveTitles(
                    warehouse, silver_tables["movies"], f"{self.name}_titles"
                ),
                lambda: LiveRatings(
                    warehouse, silver_tables["ratings"], f"{self.name}_ratings"
                ),
            ],
        )

    def apply(
        self, batch_id: int, rating_updates: DataFrame, title_changes: DataFrame
    ) -> None:
        """Merge one batch of both feeds and publish the result. Skip it if already published."""
        commit_dir = self._warehouse.root / LAYER / f"{self.name}_published"
        if (commit_dir / str(batch_id)).exists():
            return
        if batch_id > 1 and not (commit_dir / str(batch_id - 1)).exists():
            raise ValueError(
                f"batch {batch_id} cannot be applied before batch {batch_id - 1}"
            )
        edits = events.parse_film_edits(title_changes, self._settings)
        updates = events.filter_usable_updates(rating_updates, self._settings)
        run_concurrently(
            self._warehouse.spark,
            [
                lambda: self._titles.merge(batch_id, edits),
                lambda: self._ratings.merge(batch_id, updates),
            ],
        )
        run_number = get_next_run_number(self._warehouse)
        self._write_gold(run_number)
        GOLD.read(self._warehouse)
        (commit_dir / str(batch_id)).create_text(f"run {run_number}")

    def _write_gold(self, run_number: int) -> None:
        """Replace the rows for affected keys with their current versions. This is idempotent."""
        previous_gold = GOLD.read(self._warehouse)
        edited_keys = self._titles.last_touched()
        affected_keys = edited_keys.union(self._ratings.last_touched())
        films = ScratchTable(
            self._titles.last_transition(affected_keys).filter("is_current AND is_film")
        )
        ratings = self._ratings.last_transition(affected_keys).filter("is_current")
        edited_films = films.rows.join(edited_keys, "tconst", "left_semi")

        # Only directors of edited films can be added or removed.
        new_credits = ScratchTable(
            silver.build_director_bridge(self._crew, edited_films)
        )
        old_credits = previous_gold["bridge_movie_director"]
        affected_credits = old_credits.join(edited_keys, "tconst", "left_semi").union(
            new_credits.rows
        )
        director_keys = ScratchTable(affected_credits.select("nconst").distinct())
        all_credits = old_credits.join(edited_keys, "tconst", "left_anti").union(
            new_credits.rows
        )
        director_credits = lookup(
            all_credits, director_keys.rows, "nconst", "left_semi"
        )

        changes = {
            "dim_movie": (edited_keys, gold.dim_movie(edited_films)),
            "dim_director": (
                director_keys.rows,
                gold.dim_director(director_credits, self._names),
            ),
            "bridge_movie_genre": (edited_keys, silver.genre_bridge(edited_films)),
            "bridge_movie_director": (edited_keys, new_credits.rows),
            "fact_movie_ratings": (
                affected_keys,
                gold.build_fact_ratings(ratings, films.rows),
            ),
        }

        def write_table(table: str) -> None:
            (keys, new_df), old_df, buckets = (
                changes[table],
                previous_gold[table],
                GOLD.buckets_of(table),
            )
            if buckets:
                unchanged_df = filter_by_keys(old_df, keys, "left_anti")
            else:
                unchanged_df = old_df.join(keys, keys.columns, "left_anti")
            new_df = new_df.select(old_df.columns)
            self._warehouse.write(
                GOLD.name,
                table,
                new_df,
                run_number,
                bucket_by=buckets,
                unmoved=unchanged_df,
            )

        run_concurrently(
            self._warehouse.spark, [partial(write_table, table) for table in changes]
        )
        for scratch_table in (films, new_credits, director_keys):
            scratch_table.free()
