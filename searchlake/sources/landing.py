"""Landing areas: compressed copies of a dataset's CSV lines, staged for loading."""

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.cleaning import BYTE_ORDER_MARK
from searchlake.operators.ordered import ROW_INDEX_BITS, with_running_totals
from searchlake.sources.catalog import dataset_name
from searchlake.sources.line_files import (
    BLOCK_BYTES,
    fetch_blocks,
    read_blocks,
    read_lines,
)
from searchlake.sources.storage import (
    require_existing_path,
    qualify_path,
    check_no_overlap,
)
from searchlake.workspace import materialize

# Each task computes running line counts over this many bytes of a file.
SUMMED_BYTES = 1 << 36


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (file_name, byte_offset, line_text) for every non-header line of a CSV file or a folder's CSV files."""
    return as_data_lines(read_lines(spark, path, csv_only=True))


def as_data_lines(raw_lines: DataFrame) -> DataFrame:
    """Drop each file's header line and cast the remaining raw lines to strings."""
    data_df = raw_lines.filter(F.col("byte_offset") > 0)
    return data_df.select(
        "file_name", "byte_offset", F.col("raw_bytes").cast("string").alias("line_text")
    )


def read_numbered_data_lines(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like `read_data_lines`, but with the per-file line number `file_line` instead of the byte offset.

    A first pass counts the lines in each block, so that lines can be numbered without shuffling their text.
    """
    size = F.octet_length("raw_bytes")
    text = F.col("raw_bytes").cast("string")
    counts = {
        "byte_count": size,
        "line_count": size - F.octet_length(F.replace(text, F.lit("\n"))),
    }
    blocks = materialize(
        read_blocks(spark, path, block_bytes, csv_only=True)
        .withColumns(counts)
        .drop("raw_bytes")
    )
    numbered_df = with_running_totals(
        blocks,
        ["file_name"],
        "byte_offset",
        {"last_line": F.col("line_count")},
        SUMMED_BYTES,
    )
    lines = fetch_blocks(numbered_df, path).mapInArrow(
        _split_and_number_lines, "file_name string, file_line bigint, line binary"
    )
    return (
        lines.filter(F.col("file_line") > 1)
        .withColumn("line_text", F.col("line").cast("string"))
        .drop("line")
    )


def resolve_landing_area(
    spark: SparkSession, source_uri: str, landing_root: str, name: str | None = None
) -> str:
    """Return the URI of a dataset's landing area under `landing_root`. Raises if it overlaps `source_uri`."""
    landing_uri = (
        f"{qualify_path(spark, landing_root)}/{name or dataset_name(source_uri)}"
    )
    check_no_overlap(landing_uri, source_uri)
    return landing_uri


def land_with_origin(lines: DataFrame, landing_uri: str) -> DataFrame:
    """Overwrite `landing_uri` with the lines and their lineage columns, and read them back.

    The files are gzip-compressed Parquet, so the lineage columns take little space.
    """
    lines.write.parquet(landing_uri, mode="overwrite", compression="gzip")
    return lines.sparkSession.read.schema(lines.schema).parquet(landing_uri)


def land(
    spark: SparkSession, path: str, landing_root: str, name: str | None = None
) -> str:
    """Overwrite the dataset's landing area under `landing_root` with its gzipped data lines, and return its URI.

    Lines are written unchanged and without headers, as plain text that any loader can read. Each task writes its own
    file, so a large source becomes many files that load in parallel, even though gzip is not splittable.
    """
    source_uri = require_existing_path(spark, path)
    landing_uri = resolve_landing_area(spark, source_uri, landing_root, name)
    line = F.col("line_text")
    # Readers strip a byte-order mark (BOM) at the start of a file, so add a second one to preserve a first line's own.
    needs_extra_bom = (
        F.monotonically_increasing_id() % (1 << ROW_INDEX_BITS) == 0
    ) & line.startswith(BYTE_ORDER_MARK)
    output_line = F.when(
        needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)
    writer = (
        read_data_lines(spark, source_uri)
        .select(output_line)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(landing_uri, compression="gzip", lineSep="\n")
    return landing_uri


def read_landed(spark: SparkSession, landing_uri: str) -> DataFrame:
    """Read every line of a landing area written by `land` as `line_text`."""
    return spark.read.text(landing_uri, lineSep="\n").toDF("line_text")


def read_landing_areas(
    spark: SparkSession, landing_uris: Mapping[str, str]
) -> DataFrame:
    """Read (dataset, line_text) from all landing areas. `landing_uris` maps each dataset name to its URI."""
    dfs = [
        read_landed(spark, uri).select(F.lit(name).alias("dataset"), "line_text")
        for name, uri in landing_uris.items()
    ]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else spark.createDataFrame([], "dataset string, line_text string")
    )


def _split_and_number_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split blocks into numbered lines with Arrow, since Spark's `split` would replace invalid UTF-8 bytes."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        lines = pc.split_pattern(pa.array([block["raw_bytes"][:-1]]), b"\n").flatten()
        line_numbers = (
            np.arange(block["last_line"] - len(lines), block["last_line"]) + 1
        )
        file_names = pa.repeat(block["file_name"], len(lines))
        yield pa.record_batch(
            {"file_name": file_names, "file_line": line_numbers, "line": lines}
        )
