"""Test helpers for comparing results, running SQL statements in DuckDB and building small inputs."""

import json
import math
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from searchlake.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}
# Results must not change with auto-broadcast and partition coalescing off, a DST time zone or non-default write options.
ADVERSARIAL_SPARK_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxRecordsPerFile": "500",
}


def get_data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_table_rows(folder: str, table_name: str) -> list[tuple]:
    return list(
        zip(*pq.read_table(table_path(folder, table_name)).to_pydict().values())
    )


def write_rows(path: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file with the schema of the input table `table_name`."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, bytes | str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def snapshot_files(folder: Path, pattern: str = "*") -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob(pattern)
        if file.is_file()
    }


def run_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `folder` and return the schema (with Spark type names) and rows."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            path = table_path(folder, name) + (
                "/*.parquet" if Path(table_path(folder, name)).is_dir() else ""
            )
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, folder)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got!r:.500} != {wanted!r:.500}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def traffic(spark: SparkSession):
    """Yield a counter of the rows `read`, `shuffled` and `written` by jobs in the block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield row_counts
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
    assert task_metrics
    for metrics in task_metrics:
        row_counts["read"] += metrics["Input Metrics"]["Records Read"]
        row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        row_counts["written"] += metrics["Output Metrics"]["Records Written"]


def fail_once(
    monkeypatch, target: object, name: str, on_call: int = 1, after: bool = False
) -> None:
    """Simulate a crash by making one call to `target.name` raise InterruptedError, before or `after` it runs."""
    original = getattr(target, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, name, inject_failure)


def make_spy_model(folder: Path):
    """Return a model that tags text and logs calls to `folder`, and a function listing them as (language, text)."""
    folder.mkdir()

    def model(text: str, source: str, target: str) -> str:
        (folder / uuid.uuid4().hex).write_text(json.dumps([source, text]))
        return f"[{source}>{target}] {text}"

    return model, lambda: sorted(
        tuple(json.loads(file.read_text())) for file in folder.iterdir()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(
        rows,
        key=lambda row: [
            f"{value + 0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
