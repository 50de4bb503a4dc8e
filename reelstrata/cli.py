"""The command line: build and check a warehouse, follow its feeds, or run any single query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstrata.analysis.asking import QUESTIONS, answer_question
from reelstrata.analysis.questions import rating_factors_report
from reelstrata.incremental import live_tables
from reelstrata.plans import exports
from reelstrata.plans.archive import DeliveryArchive
from reelstrata.plans.catalogue import BronzeCatalogue, GoldCatalogue
from reelstrata.plans.layers import (
    BRONZE,
    GOLD,
    LAYERS,
    SILVER,
    Layer,
    build_inventory,
    preview,
)
from reelstrata.plans.refresh import refresh, resume
from reelstrata.quality.audit import audit
from reelstrata.quality.drift import drift
from reelstrata.quality.gold_checks import check_star_schema
from reelstrata.quality.quarantine import quarantine
from reelstrata.session import session_builder
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources import deliveries
from reelstrata.sources.merged import find_superseded_folders
from reelstrata.sources.tables import TableFolder
from reelstrata.sources.warehouse import Warehouse
from reelstrata.streaming import activity, current, edits, intake

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "sources plans quality analysis network incremental streaming models".split()
)
_THRESHOLDS = (
    "as_of_year",
    "vote_floor",
    "min_genre_films",
    "prolific_films",
    "listed_directors",
)
_FEED_JOBS = {
    "ratings-ingest": intake.RatingsIngest,
    "distinct-updates": intake.DistinctUpdates,
    "update-bursts": activity.UpdateBursts,
    "updates-after-changes": activity.UpdatesAfterChanges,
    "current-star": edits.CurrentStar,
}
_JOBS_FROM_SILVER = {
    "current-films": edits.CurrentFilms,
    "genre-ranking": edits.GenreRanking,
}
_JOBS_FROM_GOLD = {
    "latest-film-ratings": current.LatestFilmRatings,
    "votes-band-summary": current.VotesBandSummary,
    "vote-floor-crossings": current.VoteFloorCrossings,
    "daily-genre-activity": activity.DailyGenreActivity,
}
_MAX_DISPLAY_ROWS = 200
_COLUMNS_PER_LINE = 12


def all_queries() -> dict[str, Query]:
    """Every query that runs on a folder of input tables, by name."""
    modules = (
        import_module(f"reelstrata.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelstrata").setLevel(logging.INFO)
    args.command(args)


def _list(args: argparse.Namespace) -> None:
    """List the queries and what they are for."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _query(args: argparse.Namespace) -> None:
    """Run one query on a folder of Parquet tables, or ask one question of a warehouse."""
    settings = _settings(args)
    if args.name not in QUESTIONS:
        if args.warehouse or settings != DEFAULTS:
            raise SystemExit(
                f"a warehouse and thresholds apply only to: {', '.join(QUESTIONS)}"
            )
        answer = all_queries()[args.name](_spark(), args.tables)
    elif args.warehouse:
        answer = answer_question(_warehouse(args), args.name, settings)
    else:
        answer = QUESTIONS[args.name](
            BronzeCatalogue(TableFolder(_spark(), args.tables), settings)
        )
    _output_results(args, answer=answer)


def _deliveries(args: argparse.Namespace) -> None:
    """Check landed deliveries for missing files, bad headers and ragged lines."""
    spark = _spark()
    order = ["delivery_id", "file_name"]
    manifest = deliveries.build_landing_manifest(spark, args.landing)
    files = deliveries.validate_files(deliveries.read_landed_lines(spark, args.landing))
    faults_first = manifest.orderBy(manifest.status == "present", *order)
    _output_results(
        args, manifest=faults_first, files=files.orderBy("is_loadable", *order)
    )


def _backfill(args: argparse.Namespace) -> None:
    """Store a snapshot of every sound delivery, and publish the newest."""
    archive = DeliveryArchive(_warehouse(args), _settings(args))
    archive.load(args.landing, args.only)
    _output_results(args, deliveries=archive.report().orderBy("delivery_id"))


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the warehouse, or some of its layers, and count the stored rows."""
    warehouse = _warehouse(args)
    refresh(warehouse, args.landing, _settings(args), _select_layers(args))
    _output_results(args, tables=build_inventory(warehouse, _select_layers(args)))


def _resume(args: argparse.Namespace) -> None:
    """Finish a refresh that stopped, rebuilding only the layers that need it."""
    warehouse = _warehouse(args)
    resume(warehouse, args.landing, _settings(args))
    _output_results(args, tables=build_inventory(warehouse))


def _preview(args: argparse.Namespace) -> None:
    """Show five rows of every stored table, or of those in some layers."""
    _output_results(args, rows=preview(_warehouse(args), _select_layers(args)))


def _audit(args: argparse.Namespace) -> None:
    """Audit bronze and gold, and store the rows that cleaning discarded."""
    warehouse = _warehouse(args)
    settings = _settings(args)
    bronze = BRONZE.read(warehouse)
    gold = GOLD.read(warehouse)
    rejected = quarantine(warehouse, bronze, SILVER.read(warehouse), settings)
    _output_results(
        args,
        audit=audit(bronze, gold, settings),
        checks=check_star_schema(gold, settings),
        rejected=rejected.groupBy("table_name", "reason").agg(
            F.sum("n_rows").alias("n_rows")
        ),
    )


def _drift(args: argparse.Namespace) -> None:
    """Compare the key figures of the last refresh with those of the one before."""
    warehouse = _warehouse(args)
    before = SILVER.read(warehouse, runs_back=1)
    after = SILVER.read(warehouse)
    _output_results(
        args, drift=drift(before, after, _settings(args)).orderBy("measure")
    )


def _report(args: argparse.Namespace) -> None:
    """Answer the five business questions from the stored star schema."""
    catalogue = GoldCatalogue(GOLD.read(_warehouse(args)), _settings(args))
    _output_results(args, report=rating_factors_report(catalogue))


def _export(args: argparse.Namespace) -> None:
    """Publish the wide film table and the film chart, and print where their files are."""
    warehouse = _warehouse(args)
    catalogue = GoldCatalogue(GOLD.read(warehouse), _settings(args))
    exports.publish_wide_films(catalogue, warehouse)
    exports.publish_chart(catalogue, warehouse)
    for table in warehouse.tables(exports.LAYER):
        print(warehouse.versions(exports.LAYER, table)[-1].folder)


def _follow(args: argparse.Namespace) -> None:
    """Run a streaming job on the files in <inbox>/rating_updates and <inbox>/title_changes."""
    warehouse = _warehouse(args)
    settings = _settings(args)
    if args.job in _JOBS_FROM_GOLD:
        job = _JOBS_FROM_GOLD[args.job](
            warehouse, GoldCatalogue(GOLD.read(warehouse), settings)
        )
    elif args.job in _JOBS_FROM_SILVER:
        job = _JOBS_FROM_SILVER[args.job](warehouse, SILVER.read(warehouse), settings)
    elif args.job == "updates-after-changes":
        job = _FEED_JOBS[args.job](warehouse, settings, n_lanes=args.lanes)
    else:
        job = _FEED_JOBS[args.job](warehouse, settings)
    job.follow(
        {feed: f"{args.inbox}/{feed}" for feed in job.feeds},
        args.every,
        args.batch_bytes,
    )
    _output_results(args, result=job.read())


def _superseded(args: argparse.Namespace) -> None:
    """Print the folders of replaced tables, which are safe to expire."""
    warehouse = _warehouse(args)
    for layer in (*(layer.name for layer in LAYERS), exports.LAYER):
        for table in warehouse.tables(layer):
            for folder in warehouse.superseded(layer, table):
                print(folder)
    for folder in find_superseded_folders(warehouse, live_tables.LAYER):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    about_root = "root folder of the stored tables"
    about_landing = "holds delivery_id=<n> folders"
    reports, rules, layers = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    reports.add_argument("--output", help="new folder for the whole result, as Parquet")
    rules.add_argument(
        "--prefix", default="", help="put before the layers' names in the catalog"
    )
    rules.add_argument("--buckets", type=int, help="buckets per silver and gold table")
    rules.add_argument(
        "--strict-numbers", action="store_true", help="fail on unreadable numbers"
    )
    for name in _THRESHOLDS:
        option = "--" + name.replace("_", "-")
        default = getattr(DEFAULTS, name)
        rules.add_argument(
            option, type=int, default=default, help=f"default: {default}"
        )
    layers.add_argument("--layers", nargs="+", choices=[layer.name for layer in LAYERS])
    stored = argparse.ArgumentParser(add_help=False, parents=[rules])
    stored.add_argument("--warehouse", required=True, help=about_root)

    parser = argparse.ArgumentParser(prog="reelstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        about = command.__doc__
        sub = commands.add_parser(name, help=about, description=about, parents=parents)
        sub.set_defaults(command=command)
        return sub

    add(_list)
    query = add(_query, rules, reports)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of <table>.parquet inputs")
    source.add_argument("--warehouse", help=about_root)
    add(_deliveries, reports).add_argument(
        "--landing", required=True, help=about_landing
    )
    backfill = add(_backfill, stored, reports)
    backfill.add_argument("--landing", required=True, help=about_landing)
    backfill.add_argument(
        "--only", nargs="+", type=int, help="the deliveries to load or reload"
    )
    rebuild = add(_refresh, stored, reports, layers)
    rebuild.add_argument("--landing", help="folder with the four dumps")
    finish = add(_resume, stored, reports)
    finish.add_argument("--landing", help="needed only if bronze is unfinished")
    add(_preview, stored, reports, layers)
    for command in (_audit, _drift, _report):
        add(command, stored, reports)
    for command in (_export, _superseded):
        add(command, stored)
    follow = add(_follow, stored, reports)
    follow.add_argument("job", choices=_FEED_JOBS | _JOBS_FROM_SILVER | _JOBS_FROM_GOLD)
    follow.add_argument(
        "--inbox", required=True, help="folder in which the feeds' files land"
    )
    follow.add_argument(
        "--every", help="such as '5 minutes'; default: drain the inbox and stop"
    )
    follow.add_argument(
        "--batch-bytes", type=int, help="per batch; default: 128 MiB for each core"
    )
    follow.add_argument(
        "--lanes", type=int, help="join keys per title in updates-after-changes"
    )
    return parser


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_spark(), args.warehouse, args.prefix, args.buckets)


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{name: getattr(args, name) for name in (*_THRESHOLDS, "strict_numbers")}
    )


def _select_layers(args: argparse.Namespace) -> tuple[Layer, ...]:
    return tuple(
        layer for layer in LAYERS if not args.layers or layer.name in args.layers
    )


def _output_results(args: argparse.Namespace, **results: DataFrame) -> None:
    """Show the first rows of each result, or store them all; several go to folders of their own."""
    for name, rows in results.items():
        if args.output:
            rows.write.parquet(
                f"{args.output}/{name}" if len(results) > 1 else args.output
            )
        else:
            rows.show(
                _MAX_DISPLAY_ROWS,
                truncate=False,
                vertical=len(rows.columns) > _COLUMNS_PER_LINE,
            )
