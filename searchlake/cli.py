"""The command line: `python -m searchlake <command>`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from searchlake.functions.cleaning import DEFAULT_ENCODING
from searchlake.jobs import JOBS
from searchlake.plans.load import load_csv, read_loaded_table
from searchlake.plans.load_by_name import load_csv_by_name
from searchlake.plans.prepare import prepare_exports
from searchlake.plans.refresh import refresh_database
from searchlake.report.build import REPORT_TABLE, publish_report, published_table_name
from searchlake.report.stored import StoredReport
from searchlake.session import build_session
from searchlake.sources.catalog import ensure_database
from searchlake.sources.partitioned import DEFAULT_FILE_BYTES
from searchlake.sources.parts import DEFAULT_PART_BYTES
from searchlake.sources.storage import require_existing_path
from searchlake.sources.tables import COUNTRY_SCHEMA, ITEM_STATS_SCHEMA, RECORD_SCHEMA
from searchlake.translation.cache import TranslationCache
from searchlake.workspace import scratch_scope

MIB = 1 << 20
NAMED_SCHEMAS = {
    "records": RECORD_SCHEMA,
    "countries": COUNTRY_SCHEMA,
    "item_stats": ITEM_STATS_SCHEMA,
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            options.command(build_session(), options)
    except (ValueError, FileNotFoundError) as refusal:
        parser.error(str(refusal))


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean raw CSV exports and cut them into size-bounded parts."""
    manifest = prepare_exports(
        spark, options.path, options.output, options.part_mib * MIB, options.encoding
    )
    print(f"{manifest.count()} parts written under {options.output}/parts")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a CSV file or folder into the table named after it."""
    schema = NAMED_SCHEMAS.get(options.schema, options.schema)
    loader = (
        load_csv_by_name
        if options.by_name
        else partial(load_csv, delimiter=options.delimiter)
    )
    load = loader(
        spark, options.path, options.database, schema, landing_root=options.landing
    )
    print(
        f"{load.table}: {load.rows.count()} rows loaded, {load.rejects.count()} lines set aside"
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the search report from a database's tables `records` and `countries`."""
    ensure_database(spark, options.database)
    tables = [
        read_loaded_table(spark, f"{options.database}.{name}")
        for name in ("records", "countries")
    ]
    table = f"{options.database}.{REPORT_TABLE}"
    report = publish_report(
        *tables,
        table,
        row_limit=options.row_limit,
        **_build_translator_kwargs(spark, options),
    )
    print(f"{published_table_name(table, options.row_limit)}: {report.count()} rows")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop a database and rebuild it from raw exports and a country file."""
    report = refresh_database(
        spark,
        options.exports,
        options.countries,
        options.database,
        **_build_translator_kwargs(spark, options),
        part_bytes=options.part_mib * MIB,
        encoding=options.encoding,
        by_name=options.by_name,
        uploads_path=options.uploads,
        resume=not options.restart,
    )
    print(f"{options.database}.{REPORT_TABLE}: {report.count()} rows")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold the deltas of a stored report into few files with one row per key."""
    report = StoredReport(
        spark, require_existing_path(spark, options.folder), options.per
    )
    report.compact(options.file_mib * MIB)
    print(f"{options.folder}: {report.read_as_stored().count()} rows")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a folder of Parquet input tables."""
    result = JOBS[options.job](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_translator_kwargs(spark: SparkSession, options: argparse.Namespace) -> dict:
    return {
        "translations": (
            spark.read.parquet(options.translations) if options.translations else None
        ),
        "model": options.model,
        "cache": TranslationCache(spark, options.cache) if options.cache else None,
    }


def _unless_detected(value: str) -> str | None:
    return None if value == "detect" else value


def _parser() -> argparse.ArgumentParser:
    cutting = argparse.ArgumentParser(add_help=False)
    cutting.add_argument(
        "--part-mib",
        type=int,
        default=DEFAULT_PART_BYTES // MIB,
        help="largest part (%(default)s)",
    )
    cutting.add_argument(
        "--encoding",
        type=_unless_detected,
        default=DEFAULT_ENCODING,
        help="%(default)s, or 'detect'",
    )
    binding = argparse.ArgumentParser(add_help=False)
    binding.add_argument(
        "--by-name",
        action="store_true",
        help="bind columns by each file's header and delimiter",
    )
    translating = argparse.ArgumentParser(add_help=False)
    translating.add_argument("--translations", help="Parquet log of known translations")
    translating.add_argument(
        "--model",
        type=pkgutil.resolve_name,
        help="translation model, as package.module:name",
    )
    translating.add_argument(
        "--cache",
        help="folder that keeps the model's answers and failures between runs",
    )

    parser = argparse.ArgumentParser(prog="searchlake")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    prepare = add(_prepare, cutting)
    prepare.add_argument("path", help="an export, or a folder of exports")
    prepare.add_argument("output", help="folder for the parts and their manifest")

    load = add(_load, binding)
    load.add_argument("path", help="a CSV file, or a folder of them")
    load.add_argument("database")
    load.add_argument(
        "--schema",
        help=f"{', '.join(NAMED_SCHEMAS)}, or DDL like 'id bigint'; else it is inferred",
    )
    load.add_argument(
        "--delimiter",
        type=_unless_detected,
        default=",",
        help="or 'detect' (%(default)s)",
    )
    load.add_argument(
        "--landing",
        help="folder in which to keep a compressed copy, and load from that",
    )

    report = add(_report, translating)
    report.add_argument("database")
    report.add_argument(
        "--row-limit",
        type=int,
        help="make a trial on this many rows, in a table of its own",
    )

    refresh = add(_refresh, cutting, binding, translating)
    refresh.add_argument("exports", help="an export, or a folder of exports")
    refresh.add_argument("countries", help="CSV file of country names and codes")
    refresh.add_argument("database")
    refresh.add_argument(
        "--uploads",
        help="with --by-name: CSV files of the log to load beside the exports",
    )
    refresh.add_argument(
        "--restart",
        action="store_true",
        help="start over instead of finishing a stopped run",
    )

    compact = add(_compact)
    compact.add_argument("folder", help="a stored report")
    compact.add_argument(
        "--per",
        choices=["week", "day"],
        default="week",
        help="its partitions (%(default)s)",
    )
    compact.add_argument(
        "--file-mib",
        type=int,
        default=DEFAULT_FILE_BYTES // MIB,
        help="file size (%(default)s)",
    )

    jobs = add(_run).add_subparsers(required=True, dest="job", metavar="job")
    for name, job in JOBS.items():
        run = jobs.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        run.add_argument("tables", help="folder that holds the input tables")
        run.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, the first rows are shown",
        )
    return parser
