"""Run a full refresh of a database from raw files."""

import hashlib
import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.cleaning import DEFAULT_ENCODING, validate_encoding
from searchlake.ingest.headers import read_file_headers, with_layout
from searchlake.operators.joins import lookup_join
from searchlake.plans.load import load_csv, load_lines, read_loaded_table
from searchlake.plans.load_by_name import load_csv_by_name
from searchlake.plans.prepare import prepare_exports
from searchlake.report.build import REPORT_TABLE, publish_report
from searchlake.sources import catalog
from searchlake.sources.landing import land_with_origin, read_data_lines
from searchlake.sources.parts import (
    DEFAULT_PART_BYTES,
    validate_part_size,
    read_manifest,
    read_part_lines,
)
from searchlake.sources.storage import (
    require_existing_path,
    list_files,
    read_json_file,
    check_no_overlap,
    write_note,
)
from searchlake.sources.tables import COUNTRY_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from searchlake.translation.cache import TranslationCache
from searchlake.translation.model import Model
from searchlake.workspace import scratch_scope

log = logging.getLogger(__name__)


def refresh_database(
    spark: SparkSession,
    exports_path: str,
    countries_path: str,
    database: str,
    *,
    translations: DataFrame | None = None,
    model: Model | None = None,
    cache: TranslationCache | None = None,
    part_bytes: int = DEFAULT_PART_BYTES,
    encoding: str | None = DEFAULT_ENCODING,
    by_name: bool = False,
    uploads_path: str | None = None,
    warehouse: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Drop and recreate `database`, prepare the exports, load `records` and `countries`, and publish the report.

    Fields map to columns by position. With `by_name`, they map by each file's header, lines are landed before
    loading, and the CSV files at `uploads_path` are added to the search log. If `encoding` is None, it is detected
    per export. Model translations are stored in `cache` or, if none is given, in the database until the next refresh.

    All existing data in the database is deleted, including data written by other processes, so all arguments are
    validated first. Completed steps are checkpointed in the database folder. If `resume` is true and the previous run
    was interrupted with the same files and settings, this run resumes from the first incomplete step. Returns the
    published report.
    """
    if uploads_path is not None and not by_name:
        raise ValueError("uploaded files join the log only in a refresh by name")
    exports_uri = require_existing_path(spark, exports_path)
    countries_uri = require_existing_path(spark, countries_path)
    uploads = (
        [] if uploads_path is None else [require_existing_path(spark, uploads_path)]
    )
    database, part_bytes = catalog.validate_name(database), validate_part_size(
        part_bytes
    )
    encoding = None if encoding is None else validate_encoding(encoding)
    input_paths = [exports_uri, countries_uri, *uploads]
    run_fingerprint = _fingerprint(
        *map(list_files, input_paths), part_bytes, encoding, by_name, warehouse
    )
    input_paths += [] if translations is None else catalog.input_files(translations)
    input_paths += [] if cache is None else [cache.folder]

    # Spark's default catalog doesn't persist across processes. Creating the database re-registers its existing folder.
    catalog.ensure_database(spark, database, warehouse)
    check_no_overlap(catalog.database_folder(spark, database), *input_paths)
    progress = read_json_file(_progress_file_path(spark, database)) if resume else None
    completed_steps = (
        progress["finished"] if progress and progress["run"] == run_fingerprint else []
    )
    if not completed_steps:
        catalog.reset_database(spark, database, warehouse)

    folder = catalog.database_folder(spark, database)
    prepared_path = f"{folder}/prepared-exports"
    landing_root = f"{folder}/landed-lines"
    records_table = f"{database}.records"

    def load_records() -> None:
        lines = read_part_lines(spark, prepared_path)
        if by_name:
            lines = _land_with_layouts(
                lines,
                read_manifest(spark, prepared_path),
                uploads,
                f"{landing_root}/records",
            )
        load_lines(lines, records_table, RECORD_SCHEMA, F.col("delimiter"), by_name)

    load_lookup = (
        partial(load_csv_by_name, landing_root=landing_root) if by_name else load_csv
    )
    steps = {
        "prepare exports": lambda: prepare_exports(
            spark, exports_uri, prepared_path, part_bytes, encoding
        ),
        "load records": load_records,
        "load countries": lambda: load_lookup(
            spark, countries_uri, database, COUNTRY_SCHEMA, table="countries"
        ),
    }
    for step_name, run_step in steps.items():
        if step_name not in completed_steps:
            log.info("%s: %s", database, step_name)
            with scratch_scope():
                run_step()
            completed_steps.append(step_name)
            write_note(
                _progress_file_path(spark, database),
                {"run": run_fingerprint, "finished": completed_steps},
            )

    log.info("%s: publish report", database)
    if cache is None and model is not None:
        cache = TranslationCache(spark, f"{folder}/model-answers")
    tables = [
        read_loaded_table(spark, f"{database}.{name}")
        for name in ("records", "countries")
    ]
    report = publish_report(
        *tables, f"{database}.{REPORT_TABLE}", translations, model, cache=cache
    )
    write_note(_progress_file_path(spark, database), None)
    return report


def _land_with_layouts(
    part_lines: DataFrame, manifest: DataFrame, uploads: list[str], landing_area: str
) -> DataFrame:
    """Land the lines of all parts and uploaded files, then read them back with each file's delimiter and layout."""
    spark = part_lines.sparkSession
    export_tag = F.lit("export").alias("source")
    upload_tag = F.lit("upload").alias("source")
    first_line = F.substring_index("header", "\n", 1).alias("header")
    headers = manifest.filter(F.col("part_no") == 1).select(
        export_tag, "file_name", "delimiter", first_line
    )
    lines = part_lines.select(export_tag, "*").drop("delimiter")
    for path in uploads:
        headers = headers.unionByName(
            read_file_headers(spark, path).select(upload_tag, "*")
        )
        lines = lines.unionByName(
            read_data_lines(spark, path).select(upload_tag, "*"),
            allowMissingColumns=True,
        )
    layouts = with_layout(headers, RECORD_COLUMNS)
    return lookup_join(
        land_with_origin(lines, landing_area), layouts, ["source", "file_name"]
    )


def _progress_file_path(spark: SparkSession, database: str) -> str:
    return f"{catalog.database_folder(spark, database)}/refresh-progress.json"


def _fingerprint(*values: object) -> str:
    return hashlib.sha256(json.dumps(values, default=str).encode()).hexdigest()
