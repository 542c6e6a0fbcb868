"""Load CSV files by column name, regardless of each file's column order, header case, extra columns or delimiter."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlake.ingest.headers import read_file_headers, header_names, with_layout
from searchlake.ingest.typed_rows import as_schema
from searchlake.operators.joins import lookup_join
from searchlake.plans.load import (
    ORIGIN_COLUMN,
    LoadResult,
    find_datasets,
    infer_schema,
    load_lines,
    prepare_load_target,
)
from searchlake.sources import catalog
from searchlake.sources.landing import (
    land_with_origin,
    resolve_landing_area,
    read_numbered_data_lines,
)
from searchlake.sources.storage import base_name, require_existing_path
from searchlake.workspace import run_concurrently, scratch_scope, create_local_df

OUTCOME_SCHEMA = (
    "dataset string, file_name string, file_line bigint, reason string, double_values array<double>, "
    "other_values array<string>"
)


def load_csv_by_name(
    spark: SparkSession,
    path: str,
    database: str,
    schema: StructType | str | None = None,
    *,
    table: str | None = None,
    landing_root: str | None = None,
) -> LoadResult:
    """Load CSV files like `load_csv`, but detect the delimiter per file and map fields to columns by header name.

    Extra columns are ignored and missing columns are null. If a file's header is unreadable or matches no columns,
    all its lines are quarantined with the reason `header`. Every line retains its file name and line number; for
    loaded rows, these are in the result's `traced_rows`. If `schema` is None, it is inferred from the first file.
    """
    source = require_existing_path(spark, path)
    database, table = prepare_load_target(spark, source, database, table)
    with scratch_scope():
        headers = read_file_headers(spark, source)
        if schema is not None:
            schema = as_schema(schema)
            column_names = [name.lower() for name in schema.names]
        elif (
            first_header := headers.orderBy("file_name")
            .select("delimiter", header_names())
            .first()
        ):
            schema, column_names = (
                infer_schema(spark, source, delimiter=first_header[0]),
                first_header[1] or [],
            )
        else:
            schema, column_names = StructType(), []
        lines = read_numbered_data_lines(spark, source)
        if landing_root is not None:
            lines = land_with_origin(
                lines, resolve_landing_area(spark, source, landing_root, table)
            )
        lines_with_layout = lookup_join(
            lines,
            with_layout(headers, column_names),
            ["file_name"],
            spread_by=["file_line"],
        )
        return load_lines(
            lines_with_layout,
            f"{database}.{table}",
            schema,
            F.col("delimiter"),
            by_name=True,
        )


def load_datasets_by_name(
    spark: SparkSession, root: str, database: str, landing_root: str | None = None
) -> dict[str, LoadResult]:
    """Load every dataset folder in `root` with `load_csv_by_name` and return the results, keyed by folder name."""
    datasets = find_datasets(spark, root)
    catalog.ensure_database(spark, database)
    load_dataset = partial(
        load_csv_by_name, spark, database=database, landing_root=landing_root
    )
    results = run_concurrently(
        spark,
        [
            partial(load_dataset, folder, table=name)
            for name, folder in datasets.items()
        ],
    )
    return dict(zip(map(base_name, datasets.values()), results))


def get_line_outcomes(
    spark: SparkSession, load_results: Mapping[str, LoadResult]
) -> DataFrame:
    """Return each line's rejection reason or its values in column order, given results of `load_csv_by_name`."""
    outcome_dfs = [create_local_df(spark, [], OUTCOME_SCHEMA)]
    for dataset, result in load_results.items():
        cols_by_type = {"double": [], "string": []}
        for name, dtype in result.rows.dtypes:
            output_type = dtype if dtype in cols_by_type else "string"
            cols_by_type[output_type].append(
                F.col("`{}`".format(name.replace("`", "``"))).cast(output_type)
            )
        loaded_lines = result.traced_rows.select(
            f"{ORIGIN_COLUMN}.file_name",
            f"{ORIGIN_COLUMN}.file_line",
            F.array(*cols_by_type["double"])
            .cast("array<double>")
            .alias("double_values"),
            F.array(*cols_by_type["string"])
            .cast("array<string>")
            .alias("other_values"),
        )
        rejected_lines = result.rejects.select("file_name", "file_line", "reason")
        outcome_dfs += [
            df.withColumn("dataset", F.lit(dataset))
            for df in (loaded_lines, rejected_lines)
        ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcome_dfs
    )
