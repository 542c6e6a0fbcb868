"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

They are written as Parquet. That cuts the lineage, survives the loss of any executor, lets later steps read only
the columns they need, and tells Spark their real size before it decides on a broadcast.
"""

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchlake.sources.storage import qualify_path, remove_own_folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="searchlake-"))
        path = sc.getCheckpointDir()
    return qualify_path(spark, path)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory and register it for cleanup."""
    path = f"{get_shared_dir(spark)}/searchlake/{prefix}-{uuid.uuid4().hex}"
    register_cleanup(partial(remove_own_folder, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to Parquet and return a DataFrame that reads the stored result."""
    path = make_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpoint:
    """Checkpoint for an iterative job. Retains only the latest version and discards intermediate results."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = make_scratch_path(spark, "passes")
        self.count = 0

    def store(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of `build`, which may read the previous version, then delete that version."""
        self.count += 1
        with scratch_scope():
            df = build()
            df.write.parquet(f"{self.root}/{self.count}")
        remove_own_folder(f"{self.root}/{self.count - 1}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{self.count}")


class SharedResult:
    """A DataFrame materialized on first read and shared by steps that each run in their own `scratch_scope`.

    Its storage is freed on `release`, when this object is garbage collected, or at interpreter exit.
    """

    def __init__(self, df: DataFrame):
        self.df = df
        self._stored: DataFrame | None = None
        self._own_scope = ExitStack()
        weakref.finalize(self, self._own_scope.close)

    def read(self) -> DataFrame:
        if self._stored is None:
            context = copy_context()
            context.run(_scope.set, self._own_scope)
            self._stored = context.run(materialize, self.df)
        return self._stored

    def release(self) -> None:
        """Delete the materialized result. The next `read` recomputes it."""
        self._stored = None
        self._own_scope.close()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so its size is known and reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch directories and databases created inside the block.

    DataFrames built inside the block may depend on those directories, so write out durable results before exiting.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run `callback` when the innermost `scratch_scope` exits. Without an active scope, nothing is cleaned up."""
    if (scope := _scope.get()) is not None:
        scope.callback(callback)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently so small jobs don't leave the cluster idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(job)) for job in jobs
        ]
        return [future.result() for future in futures]
