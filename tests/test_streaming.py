"""Tests for streaming jobs across micro-batches: restarts, late data, open windows and state."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelstrata.plans import silver
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.plans.layers import GOLD
from reelstrata.plans.queries import create_full_warehouse
from reelstrata.session import configured
from reelstrata.streaming.activity import (
    DailyGenreActivity,
    UpdateBursts,
    UpdatesAfterChanges,
)
from reelstrata.streaming.current import VoteFloorCrossings, VotesBandSummary
from reelstrata.streaming.edits import CurrentFilms, CurrentStar
from reelstrata.streaming.intake import DistinctUpdates, RatingsIngest
from reelstrata.streaming.job import LateRowsError
from tests.helpers import (
    SimulatedCrash,
    CrashingWarehouse,
    make_arrow_table,
    at,
    change,
    crew,
    make_df,
    collect_sorted_rows,
    title,
    update,
    write_tables,
)


class StreamHarness:
    """Writes one input file per feed and runs a job until all available data is processed."""

    def __init__(self, base_dir):
        self.folders = {
            feed: base_dir / feed for feed in ("rating_updates", "title_changes")
        }
        for path in self.folders.values():
            path.mkdir(parents=True)

    def land(self, feed, rows):
        file_index = len(list(self.folders[feed].iterdir()))
        staging_path = self.folders[feed] / "_draft"
        pq.write_table(make_arrow_table(feed, rows), staging_path)
        staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))

    def deliver(self, job, *updates, changes=()):
        self.land("rating_updates", updates)
        self.land("title_changes", changes)
        job.follow({feed: str(path) for feed, path in self.folders.items()})
        return collect_sorted_rows(job.read())


@pytest.fixture
def inbox(tmp_path):
    return StreamHarness(tmp_path / "inbox")


@pytest.fixture
def catalogue(spark, tmp_path):
    films = [title("small"), title("big", genres="Drama,Ghost"), title("unrated")]
    ratings = [("small", "5.0", "900"), ("big", "8.0", "20000")]
    data_dir = write_tables(tmp_path, title_basics=films, title_ratings=ratings)
    return BronzeCatalogue.at(spark, data_dir)


def test_ingest_keeps_raw_rows_with_source_file(warehouse, inbox):
    valid_row = update("a", " 7.0", 5, at(0), at(30))
    invalid_row = update("a", "7,5", -1, at(30))
    inbox.deliver(RatingsIngest(warehouse), valid_row, valid_row, invalid_row)
    job = RatingsIngest(warehouse)
    counts = inbox.deliver(job, valid_row, update("a", "x", 1, None, at(30)))
    assert [row[1:] for row in counts] == [
        ("accepted", 3),
        ("bad_rating", 1),
        ("no_time", 1),
    ]
    accepted_df = (
        job.accepted()
        .filter("_ingested_at IS NOT NULL")
        .select("averageRating", "_source_file")
    )
    assert collect_sorted_rows(accepted_df) == [(" 7.0", "0.parquet")] * 2 + [
        (" 7.0", "1.parquet")
    ]
    assert collect_sorted_rows(job.quarantined().select("averageRating")) == [
        ("7,5",),
        ("x",),
    ]


def test_allows_seven_days_lateness_and_future_events_do_not_advance_watermark(
    warehouse, inbox
):
    job = DistinctUpdates(warehouse)
    inbox.deliver(
        job, update("a", "7", 1, at(10)), update("future", 7, 1, at(500), at(10))
    )
    result = inbox.deliver(
        job,
        update("a", "7.0", 1, at(10)),
        update("just in time", 7, 1, at(3), at(10)),
        update("too late", 7, 1, at(3, microseconds=-1), at(10)),
    )
    assert [row[0] for row in result] == ["a", "just in time"]
    assert collect_sorted_rows(job.untimely().select("tconst")) == [
        ("future",),
        ("too late",),
    ]


def test_file_arriving_behind_watermark_raises_late_rows_error(warehouse, inbox):
    job = DistinctUpdates(warehouse)
    for day in (30, 31):
        inbox.deliver(job, update("a", 7, day, at(day)))
    with pytest.raises(LateRowsError, match="discarded 1 timely"):
        inbox.deliver(job, update("held up", 7, 1, at(2)))


def test_hot_key_is_spread_across_join_state_partitions(spark, warehouse, inbox):
    updates = [update("hot", 7, n, at(minutes=5 * n)) for n in range(2000)]
    title_change = change(1, title("hot"), at(1, hours=11))
    assert (
        len(
            inbox.deliver(
                UpdatesAfterChanges(warehouse), *updates, changes=[title_change]
            )
        )
        == 288
    )
    reader = spark.read.format("statestore").option("joinSide", "right")
    state_df = reader.load(
        str(warehouse.root / "checkpoints" / "updates_after_changes")
    )
    partition_sizes = [
        n for _, n in collect_sorted_rows(state_df.groupBy("partition_id").count())
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500


@pytest.mark.parametrize("n_partitions", ["2", "9"])
def test_change_replication_is_independent_of_partition_count(
    spark, warehouse, inbox, n_partitions
):
    job = UpdatesAfterChanges(warehouse)
    title_change = change(1, title("a"), at(1))
    with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        assert (
            len(inbox.deliver(job, update("a", 7, 1, at(1)), changes=[title_change]))
            == 1
        )
    reader = spark.read.format("statestore").option("joinSide", "left")
    assert (
        reader.load(
            str(warehouse.root / "checkpoints" / "updates_after_changes")
        ).count()
        == 6
    )


def test_band_summary_updates_each_batch_and_recovers_from_crash(
    warehouse, inbox, catalogue
):
    job = VotesBandSummary(
        CrashingWarehouse(warehouse, "votes_band_summary", number=2), catalogue
    )
    assert collect_sorted_rows(job.read()) == [("10k–100k", 8.0, 1), ("< 1k", 5.0, 1)]
    assert inbox.deliver(job, update("small", 6.15, 10_000, at(2))) == [
        ("10k–100k", 7.08, 2)
    ]
    with pytest.raises(StreamingQueryException):
        inbox.deliver(
            job, update("big", 2, 3, at(3)), update("small", 1, 1, at(1), at(40))
        )

    result = inbox.deliver(
        VotesBandSummary(warehouse, catalogue), update("no film", 9, 9, at(4))
    )
    assert result == [("10k–100k", 6.15, 1), ("< 1k", 2.0, 1)]


def test_daily_activity_recovers_from_crash_after_batch_write(
    warehouse, inbox, catalogue
):
    class CrashingJob(DailyGenreActivity):
        def _apply(self, batch_id, updates_df):
            super()._apply(batch_id, updates_df)
            raise SimulatedCrash

    with pytest.raises(StreamingQueryException):
        inbox.deliver(CrashingJob(warehouse, catalogue), update("big", 8, 10, at(0)))
    duplicate_row = update("big", 8, 10, at(0), at(1))
    new_row = update("small", 5, 3, at(hours=23), at(6))
    assert inbox.deliver(
        DailyGenreActivity(warehouse, catalogue), duplicate_row, new_row
    ) == [
        (at(0).date(), "Drama", 2, 10, 6.5),
        (at(0).date(), "Ghost", 1, 10, 8.0),
    ]


def test_late_update_corrects_first_vote_threshold_crossing(
    warehouse, inbox, catalogue
):
    job = VoteFloorCrossings(warehouse, catalogue)
    initial_updates = [update("small", 6, 1500, at(9)), update("big", 8, 30_000, at(9))]
    assert inbox.deliver(job, *initial_updates) == [("small", at(9), 6.0, 1500, 900)]
    late_updates = [
        update("small", 7, 1000, at(2), at(50)),
        update("small", 9, 999, at(1), at(50)),
    ]
    assert inbox.deliver(job, *late_updates, update("unrated", 4, 1000, at(50))) == [
        ("small", at(2), 7.0, 1000, 900),
        ("unrated", at(50), 4.0, 1000, None),
    ]


def test_late_update_merges_two_sessions_and_result_is_finalized_once(warehouse, inbox):
    job = UpdateBursts(warehouse)
    job.follow({"rating_updates": str(inbox.folders["rating_updates"])})
    assert job.read().count() == 0

    initial_updates = [
        update("a", 7, 1, at(minutes=minute)) for minute in (0, 1, 2, 62, 63, 64)
    ]
    assert [row[3] for row in inbox.deliver(job, *initial_updates)] == [3, 3]

    update_within_gap = update("a", 9, 1, at(minutes=32), at(7, minutes=32))
    update_beyond_gap = update(
        "a", 1, 1, at(minutes=94, microseconds=1), at(7, minutes=32)
    )
    merged_sessions = [("a", at(0), at(minutes=64), 7, 7.0, 9.0)]
    assert inbox.deliver(job, update_within_gap, update_beyond_gap) == merged_sessions
    assert job.closed().count() == 0
    assert inbox.deliver(job, update("b", 5, 1, at(30))) == merged_sessions
    assert collect_sorted_rows(job.closed()) == merged_sessions


def test_changes_and_updates_join_regardless_of_arrival_order(warehouse, inbox):
    job = UpdatesAfterChanges(warehouse)
    updates = [update("a", 7, 1, at(1, microseconds=offset)) for offset in (-1, 0)]
    changes = [change(1, title("b"), at(0)), change(2, title("c"), at(7))]
    assert inbox.deliver(job, *updates, update("d", 7, 1, at(7)), changes=changes) == []
    result = inbox.deliver(
        job,
        update("b", 7, 1, at(0), at(7)),
        changes=[change(3, title("a"), at(0), at(7))] * 2,
    )
    assert [(row[0], row[4]) for row in result] == [
        (1, at(0)),
        (3, at(1, microseconds=-1)),
    ]
    with pytest.raises(ValueError, match="other rules"):
        inbox.deliver(UpdatesAfterChanges(warehouse, n_lanes=3))


def test_out_of_order_change_does_not_restore_deleted_film(spark, warehouse, inbox):
    movies_df = silver.movies(make_df(spark, "title_basics", [title("a"), title("b")]))
    job = CurrentFilms(warehouse, {"movies": movies_df})
    inbox.deliver(job, changes=[change(1, title("a"), at(5), is_deleted=True)])
    changes = [
        change(2, title("a"), at(4), at(30)),
        change(3, title("b", genres="Ghost"), at(30)),
    ]
    assert inbox.deliver(job, changes=changes) == [
        ("b", "Untitled", 2000, 100, "Ghost")
    ]
    assert collect_sorted_rows(job.films.genre_bridge()) == [("b", "Ghost")]


def test_title_reclassified_as_film_is_added_with_rating_and_director(
    spark, inbox, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        title_basics=[title("leaving"), title("coming", kind="short")],
        title_ratings=[("leaving", "5.0", "10")],
        title_crew=[crew("leaving", "old"), crew("coming", "new")],
    )
    warehouse = create_full_warehouse(spark, data_dir)
    inbox.deliver(CurrentStar(warehouse), update("coming", 8, 20, at(1)))
    changes = [
        change(1, title("coming"), at(2)),
        change(2, title("leaving"), at(2), is_deleted=True),
    ]
    inbox.deliver(CurrentStar(warehouse), changes=changes)
    assert {
        table: collect_sorted_rows(df) for table, df in GOLD.read(warehouse).items()
    } == {
        "dim_movie": [("coming", "Untitled", 2000, 2000, 100)],
        "dim_director": [("new", None)],
        "bridge_movie_genre": [("coming", "Drama")],
        "bridge_movie_director": [("coming", "new")],
        "fact_movie_ratings": [("coming", 8.0, 20)],
    }
