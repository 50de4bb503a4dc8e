"""End-to-end refresh tests, from dumps to star schema: raw ingestion, overwrites and resuming."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import input_file_name, raise_error

from reelstrata import DEFAULTS
from reelstrata.analysis import questions
from reelstrata.cli import main
from reelstrata.plans import bronze, exports, gold
from reelstrata.plans.catalogue import BronzeCatalogue, GoldCatalogue
from reelstrata.plans.layers import BRONZE, GOLD, SILVER, build_inventory, preview
from reelstrata.plans.queries import build_gold_tables
from reelstrata.plans.refresh import refresh, resume, find_unfinished_layers
from reelstrata.session import configured
from reelstrata.sources.dumps import DUMPS, RATINGS, TITLES
from reelstrata.sources.warehouse import Warehouse
from tests.helpers import (
    LARGE_SCALE_CONFIG,
    NA,
    collect_rows,
    collect_sorted_rows,
    write_lines,
)

# Synthetic dumps covering the boundary values of every rule. Spaces are written as tabs.
ROWS = {
    "title_basics": r"""
        t01 movie A 1874 1 Drama
        t02 movie B 2027 800 Drama,Comedy
        t03 movie C 1999 60 Drama,Drama
        t03 movie C 1999 60 Drama,Drama
        t04 movie "D 2000 \N Comedy
        t05 movie "E" \N 90 \N
        t06 movie F 1990 120 Drama
        t07 movie G 1873 100 Drama
        t08 movie H 2028 100 Drama
        t09 movie I 2001 0 Drama
        t10 movie J 2001 801 Drama
        t11 short K 2001 10 Drama
        t12 movie L 2010 150 War
        t13 movie M 2010 149 War""",
    "title_ratings": """
        t01 8.0 1000
        t02 10.0 100000
        t03 6.1 9999
        t03 6.1 9999
        t04 8.2 10000
        t05 0.0 99999
        t06 7.0 999
        t07 5.0 5000
        t11 9.0 2000
        t12 10.1 3000
        t13 5.0 -1""",
    "title_crew": r"""
        t01 n1
        t02 n1,n2
        t03 n1,n1
        t04 n1
        t05 n9
        t06 \N
        t07 n3
        t11 n3""",
    "name_basics": r"""
        n1 Ana
        n1 Ana
        n2 \N
        n3 Caio""",
}
EXPECTED_ROW_COUNTS = {
    "bronze": [14, 11, 8, 4],
    "silver": [8, 8, 8, 6, 3],
    "gold": [8, 3, 8, 6, 6],
}


@pytest.fixture
def landing(tmp_path):
    for dump in DUMPS:
        rows = [line.split() for line in ROWS[dump.table].strip().splitlines()]
        write_lines(
            tmp_path / "landing" / dump.file_name,
            map("\t".join, [dump.required, *rows]),
        )
    return tmp_path / "landing"


def stored(warehouse, column):
    return (
        build_inventory(warehouse)
        .toPandas()
        .groupby("layer")[column]
        .agg(list)
        .to_dict()
    )


def new_session_view(warehouse):
    """Return a warehouse on the same storage, with a prefix not yet registered in the catalog."""
    return Warehouse(
        warehouse.spark, str(warehouse.root), prefix=f"{warehouse.prefix}again_"
    )


def test_refresh_builds_all_tables_with_expected_query_results(warehouse, landing):
    refresh(warehouse, str(landing))
    assert stored(warehouse, "n_rows") == EXPECTED_ROW_COUNTS

    catalogue = GoldCatalogue(
        GOLD.read(warehouse), replace(DEFAULTS, min_genre_films=1)
    )
    ranking = collect_rows(questions.rating_by_genre(catalogue))
    assert ranking == [("Comedy", 9.1, 2), ("Drama", 8.03, 3)]
    assert collect_sorted_rows(questions.runtime_rating_corr(catalogue)) == [(0.42, 5)]
    assert ("all", 6.03, 4, 0.542) in collect_sorted_rows(
        questions.rating_by_known_runtime(catalogue)
    )
    assert ("150+ min", 9.1, 2) in collect_sorted_rows(
        questions.rating_by_runtime_band(catalogue)
    )
    assert collect_sorted_rows(questions.votes_rating_corr(catalogue)) == [(-0.323, 6)]
    assert collect_sorted_rows(questions.director_stats(catalogue)) == [
        ("n1", "Ana", 4, 8.08, 1.59),
        ("n2", NA, 1, 10.0, None),
        ("n9", None, 1, 0.0, None),
    ]
    assert collect_sorted_rows(questions.director_cohorts(catalogue)) == [
        ("occasional", 6.03, 1.59, 3),
        ("prolific", None, None, 0),
    ]
    assert (
        warehouse.spark.sql(f"FROM {warehouse.name('gold', 'dim_movie')}").count() == 8
    )


def test_bronze_keeps_raw_values_and_rerun_changes_only_load_time(warehouse, landing):
    first_load = collect_sorted_rows(
        bronze.ingest(warehouse, str(landing))["title_basics"]
    )
    tables = bronze.ingest(warehouse, str(landing))
    second_load = collect_sorted_rows(tables["title_basics"])
    assert first_load[4][:-1] == (
        "t04",
        "movie",
        '"D',
        "2000",
        NA,
        "Comedy",
        TITLES.file_name,
    )
    assert [row[:-1] for row in first_load] == [row[:-1] for row in second_load]
    assert len({row[-1] for row in first_load + second_load}) == 2
    report = collect_sorted_rows(bronze.build_load_report(tables))
    assert ("title_basics", "startYear", TITLES.file_name, 14, 0, 1, 54) in report


def test_missing_dump_fails_before_loading(warehouse, tmp_path):
    write_lines(tmp_path / TITLES.file_name, ["\t".join(TITLES.required)])
    with pytest.raises(FileNotFoundError, match=RATINGS.file_name):
        refresh(warehouse, str(tmp_path))
    assert BRONZE.last_run(warehouse) is None


def test_missing_required_column_fails_without_replacing_tables(warehouse, landing):
    write_lines(landing / RATINGS.file_name, ["tconst\taverageRating", "t01\t1.0"])
    with pytest.raises(ValueError, match="numVotes"):
        refresh(warehouse, str(landing))
    assert BRONZE.last_run(warehouse) is None


def test_failed_gold_refresh_is_not_visible_until_resumed(
    warehouse, landing, monkeypatch
):
    def get_registered_gold_files():
        names = (warehouse.name("gold", table) for table in GOLD.keys)
        return [set(warehouse.spark.sql(f"FROM {name}").inputFiles()) for name in names]

    refresh(warehouse, str(landing))
    first_run_files = get_registered_gold_files()
    write_lines(
        landing / RATINGS.file_name, ["\t".join(RATINGS.required), "t01\t1.0\t5"]
    )
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(
            gold, "dim_movie", lambda df: df.where(raise_error("broken").isNull())
        )
        refresh(warehouse, str(landing))

    assert stored(warehouse, "written_by_run")["gold"] == [1, 2, 2, 2, 2]
    assert get_registered_gold_files() == first_run_files

    reopened = new_session_view(warehouse)
    assert find_unfinished_layers(reopened) == (GOLD,)
    assert GOLD.read(reopened)["fact_movie_ratings"].count() == 6

    silver_files = {name: df.inputFiles() for name, df in SILVER.read(reopened).items()}
    resume(reopened)
    assert {
        name: df.inputFiles() for name, df in SILVER.read(reopened).items()
    } == silver_files
    assert collect_sorted_rows(GOLD.read(reopened)["fact_movie_ratings"]) == [
        ("t01", 1.0, 5)
    ]

    resume(reopened)
    runs = stored(reopened, "written_by_run")
    assert runs == {"bronze": [2] * 4, "silver": [2] * 5, "gold": [3] * 5}
    GOLD.read(warehouse)
    assert all(
        "/v0000000003-" in file
        for files in get_registered_gold_files()
        for file in files
    )


def test_preview_covers_all_tables(warehouse, landing):
    refresh(warehouse, str(landing))
    preview_pdf = preview(warehouse).toPandas()
    row_numbers = preview_pdf.groupby(["layer", "table_name"], sort=False).row_no.agg(
        sorted
    )
    assert row_numbers.tolist() == [
        [1, 2, 3, 4, 5][:n] for counts in EXPECTED_ROW_COUNTS.values() for n in counts
    ]
    facts = collect_sorted_rows(GOLD.read(warehouse)["fact_movie_ratings"])
    lines = preview_pdf.row_text[preview_pdf.table_name == "fact_movie_ratings"]
    assert len(set(lines) & {"\t".join(map(str, fact)) for fact in facts}) == 5
    assert "n9\t" in set(preview_pdf.row_text)


def test_stale_layers_are_reported_as_unfinished(warehouse, landing):
    with pytest.raises(ValueError, match="landing"):
        resume(warehouse)
    resume(warehouse, str(landing))
    assert find_unfinished_layers(warehouse) == ()
    refresh(warehouse, str(landing), layers=[BRONZE])
    assert find_unfinished_layers(warehouse) == (SILVER, GOLD)


def test_cli_commands_end_to_end(spark, landing, tmp_path, capsys):
    def run_cli(*args):
        main(
            [
                *args,
                "--warehouse",
                str(tmp_path / "it's a warehouse"),
                "--prefix",
                "cli_",
            ]
        )
        return capsys.readouterr().out

    assert "fact_movie_ratings" in run_cli(
        "refresh", "--landing", str(landing), "--buckets", "2"
    )
    assert "bad_runtime" in run_cli("audit")
    assert "Comedy" in run_cli("report", "--min-genre-films", "1")
    assert "|Ana " in run_cli("query", "top_directors", "--prolific-films", "4")
    assert (
        run_cli("preview", "--layers", "gold", "--output", str(tmp_path / "shown"))
        == ""
    )
    assert spark.read.parquet(str(tmp_path / "shown")).count() == 23
    assert "film_chart" in run_cli("export")
    assert run_cli("superseded") == ""
    run_cli("refresh", "--layers", "gold")
    assert len(run_cli("superseded").splitlines()) == 5

    with pytest.raises(LookupError, match="1 finished silver"):
        run_cli("drift")
    write_lines(
        landing / RATINGS.file_name, ["\t".join(RATINGS.required), "t01\t8.0\t1000"]
    )
    run_cli("refresh", "--landing", str(landing))
    drift_output = run_cli("drift").replace(" ", "")
    assert "|n_movies|8.0|8.0|0.0|false|" in drift_output
    assert "|n_rated|6.0|1.0|-83.33|true|" in drift_output


def test_gold_and_bronze_catalogues_produce_same_wide_table(spark, awkward):
    gold_df = exports.wide_films(GoldCatalogue(build_gold_tables(spark, awkward)))
    assert collect_sorted_rows(gold_df) == collect_sorted_rows(
        exports.wide_films(BronzeCatalogue.at(spark, awkward))
    )


def test_wide_table_is_partitioned_by_decade(spark, awkward, warehouse):
    films_df = exports.publish_wide_films(BronzeCatalogue.at(spark, awkward), warehouse)
    partition_dir = (
        films_df.where("decade = 2000")
        .select(input_file_name())
        .first()[0]
        .rpartition("/")[0]
    )
    assert partition_dir.endswith("decade=2000")
    assert (
        spark.read.parquet(partition_dir).count()
        == films_df.where("start_year DIV 10 = 200").count()
    )


def test_chart_is_sorted_across_files_and_replaces_previous_export(
    spark, sample, awkward, warehouse
):
    exports.publish_chart(BronzeCatalogue.at(spark, awkward), warehouse)
    catalogue = BronzeCatalogue.at(spark, sample)
    with configured(spark, LARGE_SCALE_CONFIG):
        files = sorted(exports.publish_chart(catalogue, warehouse).inputFiles())
    positions = [
        n for file in files for n in pq.read_table(file)["chart_position"].to_pylist()
    ]
    assert len(files) > 4
    assert positions == list(range(1, catalogue.rated.count() + 1))
