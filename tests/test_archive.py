"""Test rejecting, archiving, publishing and reloading delivery snapshots."""

import pytest

from reelstrata.cli import main
from reelstrata.plans.archive import DeliveryArchive
from reelstrata.plans.layers import GOLD, SILVER
from reelstrata.sources.dumps import CREW, NAMES, RATINGS, TITLES
from tests.helpers import collect_sorted_rows, write_lines


def land(landing_dir, delivery_id, name="Ana", rating="7.0", **overrides):
    """Write a synthetic delivery, converting spaces to tabs. All deliveries use the same keys."""
    rows = {
        TITLES: [
            "t1 movie A 2000 90 Drama,War",
            "t2 movie B 1990 80 \\N",
            " movie C 1 1 Drama",
        ],
        RATINGS: [f"t1 {rating} 10", "t9 5.0 10"],
        CREW: ["t1 n1,n2", "t2 n1", "t9 n3"],
        NAMES: [f"n1 {name}"],
    }
    for dump, lines in rows.items():
        if lines := overrides.get(dump.table, [" ".join(dump.required), *lines]):
            path = landing_dir / f"delivery_id={delivery_id}" / dump.file_name
            write_lines(path, [line.replace(" ", "\t") for line in lines])


def test_archives_deliveries_separately_and_publishes_latest_valid_one(
    warehouse, tmp_path
):
    def read_published_directors():
        return collect_sorted_rows(
            warehouse.spark.sql(f"FROM {warehouse.name('gold', 'dim_director')}")
        )

    land(tmp_path, 9)
    land(tmp_path, 10, name="Zoe", rating="11")
    land(tmp_path, 11, title_crew=["tconst writers", "t1 n1"], name_basics=None)
    land(tmp_path, 12, title_ratings=["tconst averageRating numVotes", " "])
    archive = DeliveryArchive(warehouse)
    null_counts = [None] * 7
    archive.load(str(tmp_path))
    expected = [
        (9, "archived", "", 2, 1, 2, 2, 2, 3, 1),
        (10, "published", "", 1, 1, 2, 2, 2, 3, 0),
        (11, "refused", f"{NAMES.file_name},{CREW.file_name}", *null_counts),
        (12, "refused", RATINGS.file_name, *null_counts),
    ]
    assert collect_sorted_rows(archive.report()) == expected
    assert read_published_directors() == [("n1", "Zoe"), ("n2", None)]
    with pytest.raises(LookupError, match="not been accepted"):
        archive.snapshot(11, GOLD)

    land(tmp_path, 11, name="Bea")
    archive.load(str(tmp_path), delivery_ids=[10, 11])
    expected[1:3] = (10, "archived", *expected[1][2:]), (
        11,
        "published",
        *expected[0][2:],
    )
    assert collect_sorted_rows(archive.report()) == expected
    assert read_published_directors() == [("n1", "Bea"), ("n2", None)]
    assert collect_sorted_rows(archive.snapshot(9, SILVER)["names"]) == [("n1", "Ana")]


def test_nothing_is_published_without_a_valid_delivery(spark, tmp_path, capsys):
    land(tmp_path / "landing", 1, title_basics=None)
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--warehouse",
        str(tmp_path / "films"),
    ]
    main(["backfill", *path_args, "--prefix", "refused_"])
    assert "refused" in capsys.readouterr().out
    assert not spark.catalog.databaseExists("refused_gold")
