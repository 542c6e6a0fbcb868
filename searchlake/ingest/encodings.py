"""Per-file encoding detection and decoding for raw exports, based on each file's full contents.

In UTF-16 not every 0x0A byte ends a line, so files are split on complete line feeds in their own encoding.
Tasks read and decode byte ranges directly from storage, so no text is shuffled.
"""

import codecs
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from searchlake.functions.aggregates import sum_columns
from searchlake.functions.cleaning import BYTE_ORDER_MARK
from searchlake.ingest.delimiters import SAMPLE_CHARS, detect_delimiters
from searchlake.ingest.quoted_scan import scan_records
from searchlake.sources.line_files import BLOCK_BYTES, MAX_TASK_BYTES
from searchlake.sources.storage import (
    require_existing_path,
    is_folder,
    list_files,
    resolve_filesystem,
)
from searchlake.workspace import create_local_df

UTF8 = "UTF-8"
UTF16_BE = "UTF-16BE"
UTF16_LE = "UTF-16LE"
LATIN1 = "ISO-8859-1"
BOM_ENCODINGS = {
    codecs.BOM_UTF8: UTF8,
    codecs.BOM_UTF16_BE: UTF16_BE,
    codecs.BOM_UTF16_LE: UTF16_LE,
}
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
SEARCH_BYTES = 16 << 10
ENCODING_STAT_COLUMNS = [
    "pairs",
    "zero_first",
    "zero_second",
    "replaced",
    "beyond_ascii",
]


def guess_file_encodings(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (file_name, size, encoding) for each non-empty file at `path`, which may be a file or a folder.

    A byte-order mark takes precedence. Otherwise a file is UTF-16 if most byte pairs have a single zero byte in the
    same position, or Latin-1 if decoding it as UTF-8 yields more replacements than valid non-ASCII characters.
    The default is UTF-8.
    """
    file_sizes = [
        (file.name, file.size)
        for file in list_files(require_existing_path(spark, path))
        if file.size
    ]
    blocks = _split_into_blocks(
        create_local_df(spark, file_sizes, "file_name string, size bigint"), block_bytes
    )
    schema = ", ".join(
        ["mark string", *(f"{name} bigint" for name in ENCODING_STAT_COLUMNS)]
    )
    by_file = _map_files(blocks, path, _read_encoding_stats, schema).groupBy(
        "file_name", "size"
    )
    inferred_encoding = (
        F.when(2 * F.col("zero_first") > F.col("pairs"), UTF16_BE)
        .when(2 * F.col("zero_second") > F.col("pairs"), UTF16_LE)
        .when(F.col("replaced") > F.col("beyond_ascii"), LATIN1)
        .otherwise(UTF8)
    )
    file_stats = by_file.agg(
        F.max("mark").alias("mark"), *sum_columns(*ENCODING_STAT_COLUMNS)
    )
    return file_stats.select(
        "file_name", "size", F.coalesce("mark", inferred_encoding).alias("encoding")
    )


def read_records_with_detected_encoding(
    encodings: DataFrame, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each file in its detected encoding and return (file_name, record_no, delimiter, record).

    `encodings` is the materialized result of `guess_file_encodings` for the same `path`. U+0000, a leading byte-order
    mark and an unpaired trailing UTF-16 byte are dropped. Malformed sequences are replaced with U+FFFD.
    """
    samples = _map_files(
        encodings, path, _read_sample, "line_no bigint, line_text string"
    )
    with_text = partial(
        _map_files, path=path, read=_read_block_text, schema="text string"
    )
    blocks = with_text(_split_into_blocks(encodings, block_bytes)).where(
        F.col("text") != ""
    )
    return scan_records(blocks, detect_delimiters(samples), with_text)


def _split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split each file into byte ranges from `block` (inclusive) to `stop` (exclusive)."""
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))
    )
    return files.withColumn("block", start_offsets).withColumn(
        "stop", F.col("block") + block_bytes
    )


def _map_files(
    rows: DataFrame, path: str, read: Callable[[pa.NativeFile, dict], dict], schema: str
) -> DataFrame:
    """Call `read` on the file named in each row and append the result as the columns of `schema`."""
    spark = rows.sparkSession
    uri = require_existing_path(spark, path)
    folder = uri if is_folder(uri) else uri.rsplit("/", 1)[0]
    output_schema = StructType([*rows.schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{row['file_name']}") as file:
                yield pa.RecordBatch.from_pylist([row | read(file, row)], arrow_schema)

    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        sum(file.size for file in list_files(uri)) // MAX_TASK_BYTES,
    )
    return rows.repartition(num_tasks).mapInArrow(read_partition, output_schema)


def _find_line_start(file: pa.NativeFile, offset: int, line_feed: bytes) -> int:
    """Return the offset of the first line starting at or after `offset`, or the file size if there is none."""
    if offset == 0:
        return 0
    unit_bytes = len(line_feed)
    for position in range(
        (offset - 1) // unit_bytes * unit_bytes, file.size(), SEARCH_BYTES
    ):
        data = file.read_at(SEARCH_BYTES, position)
        code_units = np.frombuffer(data, f"<u{unit_bytes}", len(data) // unit_bytes)
        if len(
            matches := np.flatnonzero(code_units == int.from_bytes(line_feed, "little"))
        ):
            return position + unit_bytes * (int(matches[0]) + 1)
    return file.size()


def _lines(
    file: pa.NativeFile, start: int, stop: int, encoding: str
) -> tuple[int, bytes]:
    """Return the start offset and raw bytes of the lines that begin within a byte range."""
    start, stop = (
        _find_line_start(file, offset, "\n".encode(encoding))
        for offset in (start, stop)
    )
    return start, file.read_at(stop - start, start) if start < stop else b""


def _read_text(file: pa.NativeFile, start: int, stop: int, encoding: str) -> str:
    _, raw = _lines(file, start, stop, encoding)
    raw = (
        raw[: len(raw) // 2 * 2]
        if encoding in (UTF16_BE, UTF16_LE)
        else raw.replace(b"\0", b"")
    )
    text = raw.decode(encoding, "replace").replace("\0", "")
    return text if start else text.removeprefix(BYTE_ORDER_MARK)


def _read_block_text(file: pa.NativeFile, row: dict) -> dict:
    return {"text": _read_text(file, row["block"], row["stop"], row["encoding"])}


def _read_sample(file: pa.NativeFile, row: dict) -> dict:
    text, start = "", 0
    while len(text) < SAMPLE_CHARS and start < row["size"]:
        text = text + _read_text(file, start, start + SEARCH_BYTES, row["encoding"])
        start = start + SEARCH_BYTES
    return {"line_no": 0, "line_text": text[:SAMPLE_CHARS]}


def _read_encoding_stats(file: pa.NativeFile, row: dict) -> dict:
    start, raw = _lines(file, row["block"], row["stop"], UTF8)
    # At an odd offset, the first byte pairs with the preceding line feed.
    aligned = b"\n" * (start % 2) + raw
    first_is_zero, second_is_zero = (
        np.frombuffer(aligned, np.uint8, len(aligned) // 2 * 2).reshape(-1, 2).T == 0
    )
    clean = raw.replace(b"\0", b"")
    text = clean.decode(UTF8, "replace")
    replacement_count = text.count(REPLACEMENT_CHAR) - clean.count(
        REPLACEMENT_CHAR.encode()
    )
    return {
        "mark": next(
            (
                name
                for bom, name in BOM_ENCODINGS.items()
                if start == 0 and raw.startswith(bom)
            ),
            None,
        ),
        "pairs": len(first_is_zero),
        "zero_first": np.count_nonzero(first_is_zero & ~second_is_zero),
        "zero_second": np.count_nonzero(second_is_zero & ~first_is_zero),
        "replaced": replacement_count,
        "beyond_ascii": len(text)
        - len(text.encode("ascii", "ignore"))
        - replacement_count,
    }
