"""Snapshots of the silver and gold tables for every valid delivery.

All deliveries in a load are cleaned in one set of jobs, using the same builders as a refresh. To
keep deliveries isolated, every title and person key is combined with its delivery ID.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelstrata.operators.reports import union_with_label
from reelstrata.plans import gold, silver
from reelstrata.plans.layers import GOLD, Layer, get_next_run_number
from reelstrata.session import run_concurrently
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources import deliveries
from reelstrata.sources.dumps import DUMPS, Dump
from reelstrata.sources.scratch import materialize
from reelstrata.sources.tables import Tables
from reelstrata.sources.warehouse import Warehouse

LAYER = "archive"
_LEDGER_TABLE = "deliveries"
_KEYS = ("tconst", "nconst")
_ROW_COUNT_COLUMNS = {
    "ratings": "n_ratings",
    "names": "n_names",
    "dim_movie": "n_movies",
    "dim_director": "n_directors",
    "bridge_movie_genre": "n_genre_pairs",
    "bridge_movie_director": "n_director_pairs",
    "fact_movie_ratings": "n_rated",
}


class DeliveryArchive:
    """An archive of tables partitioned by delivery, with a ledger of the deliveries.

    Each load writes new versions of the ten tables, containing only its own deliveries, and then a
    ledger recording each delivery's `load` and `bad_files`. An interrupted load changes nothing.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        self._warehouse = warehouse
        self._settings = settings

    def load(self, landing_dir: str, delivery_ids: Sequence[int] | None = None) -> None:
        """Load or reload all or selected deliveries, and publish the latest valid one as gold.

        A delivery is rejected unless all four dumps are present and loadable.
        """
        warehouse = self._warehouse
        started_loads = [
            warehouse.last_begun(LAYER, table) or 0 for table in warehouse.tables(LAYER)
        ]
        load_number = max(started_loads, default=0) + 1
        lines = deliveries.read_landed_lines(
            warehouse.spark, landing_dir, DUMPS, delivery_ids
        )
        manifest = deliveries.build_landing_manifest(warehouse.spark, landing_dir)
        if delivery_ids is not None:
            manifest = manifest.filter(col("delivery_id").isin(*delivery_ids))
        ledger = materialize(
            _validate_deliveries(manifest, lines).withColumn("load", lit(load_number))
        )

        self._store(
            lines.join(_filter_accepted(ledger), "delivery_id", "left_semi"),
            load_number,
        )
        if warehouse.versions(LAYER, _LEDGER_TABLE):
            ledger = ledger.union(
                self.ledger().join(ledger, "delivery_id", "left_anti")
            )
        warehouse.replace(LAYER, _LEDGER_TABLE, ledger, number=load_number)
        if (latest_id := self._newest()) is not None:
            GOLD.store(
                warehouse,
                self.snapshot(latest_id, GOLD),
                get_next_run_number(warehouse),
            )

    def ledger(self) -> DataFrame:
        """Return each `delivery_id`, its `bad_files` if rejected, and its latest `load`."""
        return self._warehouse.table(LAYER, _LEDGER_TABLE)

    def snapshot(self, delivery_id: int, layer: Layer) -> dict[str, DataFrame]:
        """Return an accepted delivery's silver or gold tables, reading only its partitions."""
        delivery_filter = col("delivery_id") == delivery_id
        entry = _filter_accepted(self.ledger()).filter(delivery_filter).first()
        if entry is None:
            raise LookupError(f"delivery {delivery_id} has not been accepted")
        stored = {table: self._stored(table, [entry.load]) for table in layer.keys}
        return {
            name: stored[name].filter(delivery_filter).drop("load", "delivery_id")
            for name in stored
        }

    def report(self) -> DataFrame:
        """Return each delivery's `status` and `bad_files`, with stored row counts if accepted."""
        ledger = self.ledger()
        is_accepted = col("bad_files") == ""
        latest_load = self._warehouse.versions(LAYER, _LEDGER_TABLE)[-1].number
        loads = [
            latest_load,
            *(row.load for row in ledger.select("load").distinct().collect()),
        ]
        unioned = union_with_label(
            "table", {table: self._stored(table, loads) for table in _ROW_COUNT_COLUMNS}
        )
        counts = (
            unioned.groupBy("delivery_id", "load")
            .pivot("table", list(_ROW_COUNT_COLUMNS))
            .count()
        )
        status = (
            when(col("delivery_id") == self._newest(), "published")
            .when(is_accepted, "archived")
            .otherwise("refused")
        )
        return ledger.join(counts, ["delivery_id", "load"], "left").select(
            "delivery_id",
            status.alias("status"),
            "bad_files",
            *[
                when(is_accepted, zeroifnull(table)).alias(count_col)
                for table, count_col in _ROW_COUNT_COLUMNS.items()
            ],
        )

    def _newest(self) -> int | None:
        return _filter_accepted(self.ledger()).agg(F.max("delivery_id")).first()[0]

    def _stored(self, table: str, loads: Sequence[int]) -> DataFrame:
        versions = (
            v for v in self._warehouse.versions(LAYER, table) if v.number in loads
        )
        return union_with_label(
            "load",
            {version.number: self._warehouse.scan(version) for version in versions},
        )

    def _store(self, lines: DataFrame, load_number: int) -> None:
        def write_table(table: str, df: DataFrame) -> DataFrame:
            df = _unpack_delivery_keys(df).hint("rebalance", "delivery_id")
            version = self._warehouse.write(
                LAYER, table, df, load_number, partition_by="delivery_id"
            )
            return _pack_delivery_keys(
                self._warehouse.scan(version), col("delivery_id")
            ).drop("delivery_id")

        def write_tables(tables: Tables) -> dict[str, DataFrame]:
            writes = [partial(write_table, *item) for item in tables.items()]
            return dict(zip(tables, run_concurrently(self._warehouse.spark, writes)))

        titles, ratings, crew, people = (
            _parse_dump_rows(lines, dump) for dump in DUMPS
        )
        cleaned = {
            "movies": silver.movies(titles, self._settings),
            "ratings": silver.ratings(ratings, self._settings),
            "names": silver.names(people),
        }
        stored = write_tables(cleaned)
        credits = silver.build_director_bridge(crew, stored["movies"])
        bridges = {
            "movie_genre_bridge": silver.genre_bridge(stored["movies"]),
            "movie_director_bridge": _pack_delivery_keys(
                credits, col("tconst.delivery_id"), ["nconst"]
            ),
        }
        write_tables(gold.build_star_schema(stored | write_tables(bridges)))


def _validate_deliveries(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each delivery's `bad_files`. A multipart dump needs all headers valid and some data."""
    keys = ["delivery_id", "file_name"]
    is_valid = bool_and(col("missing_columns") == "") & bool_or("is_loadable")
    files = (
        deliveries.validate_files(lines).groupBy(*keys).agg(is_valid.alias("is_sound"))
    )
    expected = manifest.filter(col("status") != "unexpected").join(files, keys, "left")
    bad_file_names = collect_list(
        when(~col("is_sound").eqNullSafe(True), col("file_name"))
    )
    bad_files = array_join(sort_array(bad_file_names), ",").alias("bad_files")
    return expected.groupBy("delivery_id").agg(bad_files)


def _filter_accepted(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("bad_files") == "")


def _parse_dump_rows(lines: DataFrame, dump: Dump) -> DataFrame:
    dump_lines = lines.filter(col("file_name") == dump.file_name)
    parsed = deliveries.parse_fields_by_header(dump_lines, dump.required).dropna(
        subset=dump.key
    )
    return _pack_delivery_keys(parsed, col("delivery_id"))


def _pack_delivery_keys(
    df: DataFrame, delivery_id: Column, keys: Sequence[str] = _KEYS
) -> DataFrame:
    """Replace each key column with a composite struct of the delivery ID and the original key."""
    key_cols = [key for key in keys if key in df.columns]
    delivery_field = delivery_id.alias("delivery_id")
    return df.withColumns(
        {key: struct(delivery_field, col(key).alias("key")) for key in key_cols}
    )


def _unpack_delivery_keys(df: DataFrame) -> DataFrame:
    key_cols = [key for key in _KEYS if key in df.columns]
    unpacked_keys = {key: col(key)["key"] for key in key_cols}
    return df.withColumns(
        unpacked_keys | {"delivery_id": col(key_cols[0])["delivery_id"]}
    )
