"""Manage databases and tables in the session catalog."""

import hashlib
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchlake.sources.storage import (
    base_name,
    is_folder,
    make_folder,
    qualify_path,
    check_no_overlap,
)
from searchlake.workspace import make_scratch_path, register_cleanup

VALID_NAME = re.compile(r"[A-Za-z0-9_]+")


def validate_name(name: str) -> str:
    """Return a database or table name in lowercase. Raises ValueError if it is empty or not a valid identifier."""
    if not name or not VALID_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return name.lower()


def dataset_name(uri: str) -> str:
    """Derive a table name from a CSV file or folder, dropping the file's extension or the folder's `.csv` suffix.

    Invalid names are sanitized with underscores and a short hash suffix, so that `a b` and `a.b` don't collide.
    """
    name = re.sub(
        r"(?i)(?<=.)\.csv\Z" if is_folder(uri) else r"(?<=.)\.[^.]*\Z",
        "",
        base_name(uri),
    )
    return name.lower() if VALID_NAME.fullmatch(name) else unique_table_name(name)


def unique_table_name(text: str) -> str:
    """Sanitize `text` into a valid table name, with a hash suffix to avoid collisions."""
    return f"{re.sub('[^a-z0-9]+', '_', text.lower())}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"


def database_folder(spark: SparkSession, database: str) -> str:
    return qualify_path(
        spark,
        unquote(spark.catalog.getDatabase(f"`{validate_name(database)}`").locationUri),
    )


def table_folder(spark: SparkSession, table: str) -> str:
    """Return the storage location of `database.table`, or of `table` in the current database."""
    database, name = _split_table_name(spark, table)
    return f"{database_folder(spark, database)}/{name}"


def ensure_database(
    spark: SparkSession, database: str, warehouse: str | None = None
) -> None:
    """Create the database if it doesn't exist, under `warehouse` or the session's default warehouse."""
    database = validate_name(database)
    ddl = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if warehouse is not None:
        location = re.sub(
            r"(['\\])", r"\\\1", f"{qualify_path(spark, warehouse)}/{database}.db"
        )
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def reset_database(
    spark: SparkSession, database: str, warehouse: str | None = None
) -> None:
    """Drop the database and all its contents, then recreate it."""
    spark.sql(f"DROP DATABASE IF EXISTS `{validate_name(database)}` CASCADE")
    ensure_database(spark, database, warehouse)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in the shared scratch folder, for jobs whose caller doesn't specify one."""
    database = f"searchlake_{uuid.uuid4().hex}"
    ensure_database(spark, database, make_scratch_path(spark, "warehouse"))
    register_cleanup(lambda: spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE"))
    return database


def scratch_table(spark: SparkSession, name: str) -> str:
    """Create a scratch database and return the qualified name for a table in it."""
    return f"{create_scratch_database(spark)}.{name}"


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Save `df` as a Parquet table, overwriting any existing table regardless of schema, and read it back.

    The explicit path lets a rerun overwrite files left by a run that failed before the table was registered.
    """
    spark = df.sparkSession
    folder = table_folder(spark, table)
    check_no_overlap(folder, *input_files(df))
    df.write.saveAsTable(
        _quote_table_name(spark, table), format="parquet", mode="overwrite", path=folder
    )
    return spark.table(_quote_table_name(spark, table))


def find_table(spark: SparkSession, table: str) -> DataFrame | None:
    name = _quote_table_name(spark, table)
    return spark.table(name) if spark.catalog.tableExists(name) else None


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote_table_name(spark, table)}")


def register_table(
    spark: SparkSession, table: str, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Register `folder` as an external Parquet table. The folder may be empty if a `schema` is given."""
    make_folder(folder)
    return spark.catalog.createTable(
        _quote_table_name(spark, table), path=folder, source="parquet", schema=schema
    )


def input_files(df: DataFrame) -> list[str]:
    """Return the fully qualified, percent-decoded URIs of the files that `df` reads."""
    return [unquote(uri) for uri in df.inputFiles()]


def _split_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    database, _, name = table.rpartition(".")
    return validate_name(database or spark.catalog.currentDatabase()), validate_name(
        name
    )


def _quote_table_name(spark: SparkSession, table: str) -> str:
    return "`{}`.`{}`".format(*_split_table_name(spark, table))
