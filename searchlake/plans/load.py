"""Load CSV files into typed tables, quarantining lines that don't match the schema."""

from collections import Counter
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlake.ingest.exports import detect_delimiters_from_files
from searchlake.ingest.inference import SAMPLE_ROWS, table_schema, type_profile
from searchlake.ingest.typed_rows import as_schema, validate_lines
from searchlake.sources import catalog
from searchlake.sources.landing import (
    land,
    land_with_origin,
    resolve_landing_area,
    read_data_lines,
)
from searchlake.sources.line_files import list_csv_files, read_first_lines
from searchlake.sources.storage import (
    base_name,
    require_existing_path,
    list_folders,
    make_folder,
    read_json_file,
    check_no_overlap,
    write_note,
)
from searchlake.workspace import run_concurrently

REJECTS_SUFFIX = "_rejects"
SCHEMA_FILE = "_schema.json"
# Internal columns, prefixed to make collisions with CSV headers unlikely.
OUTCOME_COLUMN = "searchlake_outcome"
REJECTED_COLUMN = "searchlake_rejected"
ORIGIN_COLUMN = "searchlake_origin"


class LoadResult(NamedTuple):
    """The result of a load: the qualified table name, the loaded rows and the quarantined rows.

    When loading by column name, `traced_rows` holds the loaded rows plus their lineage in ORIGIN_COLUMN.
    """

    table: str
    rows: DataFrame
    rejects: DataFrame
    traced_rows: DataFrame | None = None


def load_csv(
    spark: SparkSession,
    path: str,
    database: str,
    schema: StructType | str | None = None,
    *,
    table: str | None = None,
    delimiter: str | None = ",",
    landing_root: str | None = None,
) -> LoadResult:
    """Load a CSV file or folder, overwriting the target table and its quarantine table `<table>_rejects`.

    The table is named after the source by default. For a folder, *.csv files are read non-recursively. Each file's
    first line is skipped, and fields map to columns by position. If `schema` is None, it is inferred from a sample;
    see `infer_schema`. If `delimiter` is None, it is detected from the first file. If `landing_root` is set, a
    compressed copy of the files is landed there first and the table is loaded from that copy.
    """
    source = require_existing_path(spark, path)
    delimiter = delimiter or _detect_first_file_delimiter(spark, source)
    schema = (
        infer_schema(spark, source, delimiter=delimiter)
        if schema is None
        else as_schema(schema)
    )
    if not schema:
        raise ValueError(f"{path} has no readable header")
    database, table = prepare_load_target(spark, source, database, table)
    lines = read_data_lines(spark, source)
    if landing_root is not None:
        lines = land_with_origin(
            lines, resolve_landing_area(spark, source, landing_root, table)
        )
    return load_lines(lines, f"{database}.{table}", schema, delimiter)


def prepare_load_target(
    spark: SparkSession, source: str, database: str, table: str | None
) -> tuple[str, str]:
    """Validate and return the target database and table names for `source`, creating the database if needed."""
    database = catalog.validate_name(database)
    table = catalog.validate_name(table or catalog.dataset_name(source))
    catalog.ensure_database(spark, database)
    for target_table in (table, table + REJECTS_SUFFIX):
        check_no_overlap(
            catalog.table_folder(spark, f"{database}.{target_table}"), source
        )
    return database, table


def infer_schema(
    spark: SparkSession,
    path: str,
    sample_rows: int | None = SAMPLE_ROWS,
    overrides: Mapping[str, str] | None = None,
    delimiter: str = ",",
) -> StructType:
    """Infer the schema of a CSV file or folder from the first `sample_rows` of its first file, or all rows if None.

    `overrides` sets explicit column types, such as `{"item_code": "string"}` to preserve leading zeros. Returns
    an empty schema if the header has malformed quoting.
    """
    source = require_existing_path(spark, path)
    sample = read_first_lines(spark, _first_file(source), (sample_rows or 0) + 1)
    sample = sample.withColumn("line_text", F.col("raw_bytes").cast("string"))
    header = sample.filter(F.col("byte_offset") == 0)
    rows = (
        read_data_lines(spark, source)
        if sample_rows is None
        else sample.filter(F.col("byte_offset") > 0)
    )
    header, rows = (df.withColumn("dataset", F.lit("")) for df in (header, rows))
    return table_schema(type_profile(header, rows, delimiter), overrides)


def load_lines(
    lines: DataFrame,
    table: str,
    schema: StructType | str,
    delimiter: Column | str = ",",
    by_name: bool = False,
) -> LoadResult:
    """Overwrite `table` with the lines that match `schema`, and `<table>_rejects` with the rest; see `validate_lines`.

    `lines` must have a `line_text` column; its other columns are lineage metadata, retained for rejected lines. The
    text is read and parsed only once: a single write partitions the lines by outcome, and the table is registered
    on the `loaded` partition. If the schema is empty, only the quarantine table is created.
    """
    spark = lines.sparkSession
    schema = as_schema(schema)
    folder = catalog.table_folder(spark, table)
    check_no_overlap(folder, *catalog.input_files(lines))
    is_rejected = F.col("reason").isNotNull()
    lineage_cols = lines.drop("line_text", "layout").columns
    outcomes = validate_lines(lines, schema, delimiter, by_name).select(
        "row.*",
        *([F.struct(*lineage_cols).alias(ORIGIN_COLUMN)] if by_name else []),
        F.when(
            is_rejected, F.struct(*lineage_cols, "reason", "column_name", "line_text")
        ).alias(REJECTED_COLUMN),
        F.when(is_rejected, "rejected").otherwise("loaded").alias(OUTCOME_COLUMN),
    )
    catalog.drop_table(spark, table)
    outcomes.write.option("partitionOverwriteMode", "static").parquet(
        folder, mode="overwrite", partitionBy=OUTCOME_COLUMN
    )

    def read_partition(outcome: str, template_df: DataFrame) -> DataFrame:
        make_folder(f"{folder}/{OUTCOME_COLUMN}={outcome}")
        return spark.read.schema(template_df.schema).parquet(
            f"{folder}/{OUTCOME_COLUMN}={outcome}"
        )

    rejected_lines = read_partition(
        "rejected", outcomes.select(REJECTED_COLUMN)
    ).select(f"{REJECTED_COLUMN}.*")
    rejects = catalog.replace_table(rejected_lines, table + REJECTS_SUFFIX)
    traced_rows = (
        read_partition("loaded", outcomes.drop(REJECTED_COLUMN, OUTCOME_COLUMN))
        if by_name
        else None
    )
    if not schema:
        return LoadResult(table, spark.range(0).select(), rejects, traced_rows)
    write_note(f"{folder}/{SCHEMA_FILE}", schema.jsonValue())
    return LoadResult(table, read_loaded_table(spark, table), rejects, traced_rows)


def read_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a loaded table, registering it if needed, since Spark's default catalog doesn't persist across processes."""
    if (existing_table := catalog.find_table(spark, table)) is not None:
        return existing_table
    folder = catalog.table_folder(spark, table)
    schema = read_json_file(f"{folder}/{SCHEMA_FILE}")
    if schema is None:
        raise FileNotFoundError(f"{table} has not been loaded")
    if catalog.find_table(spark, table + REJECTS_SUFFIX) is None:
        catalog.register_table(spark, table + REJECTS_SUFFIX, folder + REJECTS_SUFFIX)
    return catalog.register_table(
        spark, table, f"{folder}/{OUTCOME_COLUMN}=loaded", StructType.fromJson(schema)
    )


def find_datasets(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the URI of each folder in `root` that contains CSV files, keyed by a unique table name."""
    root = require_existing_path(spark, root)
    folders = [f"{root}/{name}" for name in list_folders(root)]
    names = {
        folder: catalog.dataset_name(folder)
        for folder in folders
        if list_csv_files(folder)
    }
    name_counts = Counter(
        [*names.values(), *(name + REJECTS_SUFFIX for name in names.values())]
    )
    return {
        (
            name
            if name_counts[name] == 1
            else catalog.unique_table_name(base_name(folder))
        ): folder
        for folder, name in names.items()
    }


def land_datasets(spark: SparkSession, root: str, landing_root: str) -> dict[str, str]:
    """Land every dataset folder in `root` and return the landing area URIs, keyed by folder name."""
    datasets = find_datasets(spark, root)
    jobs = [
        partial(land, spark, folder, landing_root, name)
        for name, folder in datasets.items()
    ]
    return dict(zip(map(base_name, datasets.values()), run_concurrently(spark, jobs)))


def load_datasets(
    spark: SparkSession,
    root: str,
    database: str,
    landing_root: str | None = None,
    delimiter: str | None = ",",
) -> dict[str, LoadResult]:
    """Load every dataset folder in `root` with an inferred schema and return the results, keyed by folder name.

    If `delimiter` is None, it is detected per dataset. A folder is skipped if its first file has an unreadable
    header, since no columns can be inferred.
    """
    datasets = find_datasets(spark, root)
    catalog.ensure_database(spark, database)

    def load_dataset(name: str, folder: str) -> LoadResult | None:
        sep = delimiter or _detect_first_file_delimiter(spark, folder)
        if schema := infer_schema(spark, folder, delimiter=sep):
            return load_csv(
                spark,
                folder,
                database,
                schema,
                table=name,
                delimiter=sep,
                landing_root=landing_root,
            )
        return None

    results = run_concurrently(
        spark,
        [partial(load_dataset, name, folder) for name, folder in datasets.items()],
    )
    return {
        base_name(folder): result
        for folder, result in zip(datasets.values(), results)
        if result is not None
    }


def _detect_first_file_delimiter(spark: SparkSession, source: str) -> str:
    return detect_delimiters_from_files(spark, _first_file(source)).first()["delimiter"]


def _first_file(source: str) -> str:
    files = [file for file in list_csv_files(source) if file.size > 0]
    if not files:
        raise FileNotFoundError(f"{source} holds no CSV text")
    return files[0].uri
