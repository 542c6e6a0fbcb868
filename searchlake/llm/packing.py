"""Pack tokenised documents into fixed-capacity training sequences with little padding and no unnecessary splits."""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.llm.batches import to_binary_array, concat_ranges
from searchlake.llm.packing_plan import Pattern, plan_sequences
from searchlake.llm.tables import sanitize_text
from searchlake.llm.tokens import encode_documents, broadcast_tokenizer
from searchlake.workspace import materialize, get_shuffle_partitions, create_local_df

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, copies bigint, first_sequence bigint, offset bigint"
GROUPS_PER_PARTITION = 4


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise (doc_id, text) rows into (doc_id, piece, start, length, ids) pieces of at most `capacity` tokens.

    `end_id` is appended to every document, so a null or empty text produces a single one-token piece. The first piece
    holds the remainder, and all later pieces are full. `ids` holds little-endian unsigned 32-bit integers. Each row is
    treated as a separate document, including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        partial(_chunk_batches, tokenizer_broadcast, capacity, end_id), PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each (doc_id, piece, length, ...) row a `sequence_id` and a contiguous `offset` within that sequence.

    Packing patterns are planned from the length histogram. Each piece is then joined to a slot by its rank among
    pieces of the same length, so rows are shuffled once and no bin packing runs on the executors. Every row is
    assigned, including duplicates, and empty input produces empty output. Existing `sequence_id` and `offset` columns
    are replaced. Raises ValueError if a length is not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Safe to broadcast: only a few rows per length, regardless of corpus size.
    slots = F.broadcast(
        create_local_df(
            spark, _generate_slots(plan_sequences(histogram, capacity)), SLOT_SCHEMA
        )
    )
    assigned = (
        _rank_pieces(pieces, histogram)
        .join(slots, "length")
        .filter("rank BETWEEN first_rank AND last_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids`, plus the `doc_ids` and `lengths` for its attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _chunk_batches(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, offsets in encode_documents(shared, end_id, batches):
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        token_bytes = to_binary_array(
            ids, np.append(offsets[doc_index] + start, len(ids))
        ).cast(pa.binary())
        columns = [
            doc_ids.take(doc_index),
            piece_index.astype(np.int32),
            start,
            end - start,
            token_bytes,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _rank_pieces(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Return (row, length, rank) with zero-based ranks per length. Frequent lengths are salted to avoid skew."""
    spark = pieces.sparkSession
    rows_per_group = 1 + sum(histogram.values()) // (
        GROUPS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    salt_counts = [
        (length, 1 + count // rows_per_group) for length, count in histogram.items()
    ]
    salts = F.broadcast(
        create_local_df(spark, salt_counts, "length bigint, salts bigint")
    )
    # Pieces with a null id would all share a salt, so also hash their file row index, which is stable across retries.
    fallback_id = F.when(
        F.col("doc_id").isNull(), pieces.metadataColumn("_metadata")["row_index"]
    )
    rows = pieces.select(
        F.struct("*").alias("row"),
        "length",
        F.xxhash64("doc_id", "piece", fallback_id).alias("hash"),
    )
    rows = rows.join(salts, "length").withColumn("salt", F.pmod("hash", "salts"))
    # Safe to collect: one row per length plus a few per shuffle partition.
    running_counts, offset_rows = Counter(), []
    for length, salt, count in sorted(rows.groupBy("length", "salt").count().collect()):
        offset_rows.append((length, salt, running_counts[length]))
        running_counts[length] += count
    rank_offsets = F.broadcast(
        create_local_df(spark, offset_rows, "length bigint, salt bigint, before bigint")
    )
    position = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("hash", "row")
    )
    numbered = rows.withColumn("position", position).join(
        rank_offsets, ["length", "salt"]
    )
    return numbered.selectExpr("row", "length", "before + position - 1 AS rank")


def _generate_slots(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a `SLOT_SCHEMA` row for each run of equal lengths in a pattern, with the rank range of its pieces."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, run in groupby(pattern):
            copies = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + copies * count - 1, copies, first_sequence, offset
            next_rank[length] += copies * count
            offset += copies * length
        first_sequence += count
