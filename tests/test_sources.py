"""Tests for dump readers, delivery validation, versioned tables and merged tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, desc, lit

from reelstrata.sources import deliveries
from reelstrata.sources.dumps import CREW, DUMPS, NAMES, RATINGS, TITLES, read_dump
from reelstrata.sources.merged import MergedTable, find_superseded_folders
from reelstrata.sources.scratch import get_checkpoint_folder
from reelstrata.sources.warehouse import Warehouse
from tests.helpers import NA, make_df, collect_sorted_rows, write_lines


def test_dumps_are_read_verbatim(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    lines = ["a\tb\tc", '"Quoted"\t"Open\t\\N', "#x\t \t", "\0y\tback\\", "1\t2\t3\t4"]
    write_lines(tmp_path / "dump.tsv.gz", lines)
    assert collect_sorted_rows(read_dump(spark, str(tmp_path / "dump.tsv.gz"))) == [
        ("\0y", "back\\", None),
        ('"Quoted"', '"Open', NA),
        ("#x", " ", None),
        ("1", "2", "3"),
    ]


def test_read_dump_supports_quote_option(spark, tmp_path):
    write_lines(tmp_path / "dump.tsv.gz", ["a\tb", '"x\ty"\tz'])
    assert collect_sorted_rows(read_dump(spark, str(tmp_path), quote='"')) == [
        ("x\ty", "z")
    ]


def test_read_dump_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_lines(tmp_path / "1.tsv.gz", ["a\tb", "1\t2"])
    write_lines(tmp_path / "2.tsv.gz", ["b\ta", "2\t1"])
    with pytest.raises(Exception, match="header"):
        read_dump(spark, str(tmp_path)).collect()


@pytest.fixture
def landing(tmp_path):
    # Synthetic deliveries, deliberately malformed.
    header = "tconst\tdirectors"
    files = {
        f"delivery_id=1/{CREW.file_name}": [header, 't1\t"n1', " \t", header],
        f"delivery_id=1/{NAMES.file_name}": ["nconst\tprimaryName"],
        "delivery_id=1/old crew+.tsv.gz": ["tconst\tdirectors", "t0\tn0"],
        f"delivery_id=2/{CREW.file_name}/a.gz": [
            "directors\tx\ttconst",
            "n2\t\tt2\textra",
            "n3",
        ],
        f"delivery_id=2/{CREW.file_name}/b.gz": [
            "tconst\ttconst",
            "t4\tother",
            "\tother",
        ],
        "notes.txt.gz": ["not part of any delivery"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    return tmp_path


def test_manifest_lists_present_missing_and_unexpected_files(spark, landing):
    def get_size(*names):
        return sum((landing / name).stat().st_size for name in names)

    part_files = [f"delivery_id=2/{CREW.file_name}/{part}" for part in ("a.gz", "b.gz")]
    assert collect_sorted_rows(
        deliveries.build_landing_manifest(spark, str(landing))
    ) == [
        (1, NAMES.file_name, "present", get_size(f"delivery_id=1/{NAMES.file_name}")),
        (
            1,
            "old crew+.tsv.gz",
            "unexpected",
            get_size("delivery_id=1/old crew+.tsv.gz"),
        ),
        (1, TITLES.file_name, "missing", None),
        (1, CREW.file_name, "present", get_size(f"delivery_id=1/{CREW.file_name}")),
        (1, RATINGS.file_name, "missing", None),
        (2, NAMES.file_name, "missing", None),
        (2, TITLES.file_name, "missing", None),
        (2, CREW.file_name, "present", get_size(*part_files)),
        (2, RATINGS.file_name, "missing", None),
    ]


def test_manifest_includes_hidden_and_partially_copied_files(spark, tmp_path):
    file_names = {
        1: ["_title.crew.tsv.gz", ".name.basics.tsv.gz", "x.gz._COPYING_"],
        2: ["_notes.gz"],
    }
    expected = [
        (delivery_id, dump.file_name, "missing")
        for delivery_id in file_names
        for dump in DUMPS
    ]
    for delivery_id in file_names:
        for name in file_names[delivery_id]:
            write_lines(tmp_path / f"delivery_id={delivery_id}" / name, ["a line"])
            expected.append((delivery_id, name, "unexpected"))
    manifest_df = deliveries.build_landing_manifest(spark, str(tmp_path))
    assert collect_sorted_rows(manifest_df.drop("size_bytes")) == sorted(expected)


def test_each_delivered_file_is_parsed_with_its_own_header(spark, landing):
    assert collect_sorted_rows(
        deliveries.read_delivered(spark, str(landing), CREW)
    ) == [
        (1, CREW.file_name, "t1", '"n1'),
        (1, CREW.file_name, "tconst", "directors"),
        (2, CREW.file_name, None, None),
        (2, CREW.file_name, None, "n3"),
        (2, CREW.file_name, "t2", "n2"),
        (2, CREW.file_name, "t4", None),
    ]


def test_landed_files_are_validated(spark, landing):
    validation_df = deliveries.validate_files(
        deliveries.read_landed_lines(spark, str(landing))
    )
    assert collect_sorted_rows(validation_df.drop("piece")) == [
        (1, NAMES.file_name, 2, "", 0, 0, 0, 0, False),
        (1, "old crew+.tsv.gz", 2, "", 1, 0, 0, 0, False),
        (1, CREW.file_name, 2, "", 2, 1, 0, 0, True),
        (2, CREW.file_name, 2, "directors", 2, 0, 0, 0, False),
        (2, CREW.file_name, 3, "", 2, 0, 1, 1, True),
    ]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("layer", "numbers", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace("layer", "numbers", failing_df)
    assert warehouse.table("layer", "numbers").count() == 3
    assert warehouse.replace("layer", "numbers", spark.range(0)).count() == 0
    assert len(warehouse.superseded("layer", "numbers")) == 2


def test_versions_from_other_runs_are_never_removed(spark, warehouse):
    warehouse.write("layer", "numbers", spark.range(1))
    reopened = Warehouse(spark, str(warehouse.root), warehouse.prefix)
    reopened.write("layer", "numbers", spark.range(2))
    reopened.write("layer", "numbers", spark.range(3))
    reopened.discard_own("layer", "numbers", before=3)
    assert [version.number for version in reopened.versions("layer", "numbers")] == [
        1,
        3,
    ]


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    name = warehouse.name("layer", "numbers")
    spark.sql(f"CREATE SCHEMA {warehouse.prefix}layer")
    spark.range(7).write.saveAsTable(name)
    with pytest.raises(ValueError, match="belongs to something else"):
        warehouse.replace("layer", "numbers", spark.range(1))
    assert spark.table(name).count() == 7


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_small_batches_do_not_rewrite_merged_table(spark, warehouse):
    def make_batch(*rows):
        return make_df(spark, "id bigint, age bigint", rows)

    initial_df = spark.range(50_000).selectExpr("id", "5L AS age")
    table = MergedTable(warehouse, "live", "ages", ["id"], [desc("age")], initial_df)
    table.merge(1, make_batch((1, 9), (1, 7), (2, 4), (-1, 0)))
    table.merge(2, make_batch((1, 8), (2, 6)))
    table.merge(1, make_batch((1, 99)))
    assert len(warehouse.versions("live", "ages")) == 1

    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (-1, 0),
        (0, 5),
        (1, 9),
        (2, 6),
    ]
    table.compact()
    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (-1, 0),
        (0, 5),
        (1, 9),
        (2, 6),
    ]
    expected_changes = [(1, 9, True, True), (2, 5, True, False), (2, 6, False, True)]
    assert collect_sorted_rows(table.last_transition()) == expected_changes
    assert table.read().count() == 50_001
    with pytest.raises(ValueError, match="before batch 3"):
        table.merge(4, make_batch())


def test_compaction_purges_deleted_keys(spark, warehouse):
    def make_batch(batch_id, *ids):
        return make_df(spark, "id int, batch int", [(key, batch_id) for key in ids])

    is_deleted = col("batch") % 2 == 1
    table = MergedTable(
        warehouse,
        "live",
        "ids",
        ["id"],
        [desc("batch")],
        make_batch(0, 1, 2),
        is_deleted,
    )
    table.merge(1, make_batch(1, 1, 2, 3))
    table.merge(2, make_batch(2, 2))
    table.compact()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.table("live", "ids"))
        == [(2, 2)]
    )


def make_age_df(spark, age):
    # Use enough rows that data, rather than bucket file footers, dominates the snapshot size.
    return spark.range(20_000, numPartitions=1).withColumn("age", lit(age))


def make_ages_table(warehouse):
    return MergedTable(
        warehouse,
        "live",
        "ages",
        ["id"],
        [desc("age")],
        make_age_df(warehouse.spark, 0),
    )


def assert_age_incremented_to(table, age):
    changes_df = table.last_transition().drop("id").distinct()
    assert collect_sorted_rows(changes_df) == [
        (age - 1, True, False),
        (age, False, True),
    ]


def test_repeated_merges_compact_and_remove_old_versions(spark, warehouse):
    table = make_ages_table(warehouse)
    for batch_id in range(1, 9):
        table.merge(batch_id, make_age_df(spark, batch_id))
        assert_age_incremented_to(table, batch_id)
    assert len(warehouse.versions("live", "ages")) == 2
    assert len(warehouse.versions("live", "ages_batches")) <= 3
    assert find_superseded_folders(warehouse, "live") == []


def test_folders_from_earlier_runs_are_superseded_only_when_unreferenced(
    spark, warehouse
):
    for batch_id in range(1, 8):
        table = make_ages_table(Warehouse(spark, str(warehouse.root), warehouse.prefix))
        table.merge(batch_id, make_age_df(spark, batch_id))
        referenced_paths = " ".join(
            table.read().inputFiles() + table.last_transition().inputFiles()
        )
        assert not any(
            folder.name in referenced_paths
            for folder in find_superseded_folders(warehouse, "live")
        )
    assert_age_incremented_to(table, 7)
    assert len(find_superseded_folders(warehouse, "live")) >= 4
