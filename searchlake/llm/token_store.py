"""Sharded storage of a corpus as one stream of token ids, with random access for training.

Tasks write `<folder>/shards/*.dac` with file names unique to each attempt. Spark commits the file list to
`<folder>/manifest`. Readers use only the manifest, so orphaned files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm.batches import to_binary_array, sizes_to_offsets, slice_by_size
from searchlake.llm.dac import CodeReader, write_codes
from searchlake.llm.tables import sanitize_text
from searchlake.llm.tokens import encode_documents, broadcast_tokenizer
from searchlake.operators.joins import lookup_join
from searchlake.operators.ordered import with_running_totals
from searchlake.sources.storage import resolve_filesystem, make_folder, qualify_path
from searchlake.workspace import materialize, get_shuffle_partitions

MANIFEST_SCHEMA = "shard_no bigint, file string, n_documents bigint, n_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
SHARD_TOKENS = 1 << 22
READ_TOKENS = 1 << 20
# shard_no = partition id * SHARDS_PER_TASK + shard index within the task.
SHARDS_PER_TASK = 1 << 24
TASKS_PER_BLOCK = 1024

# (doc ids, token ids, document offsets into the token ids)
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize (doc_id, text) rows and write them in ascending doc_id order. `folder` must not already hold a store.

    `end_id` is appended to every document, so null or empty text yields one token. Null ids sort first. Rows with
    duplicate ids are all written, ordered by text. A shard is closed after the document that brings it to
    `shard_tokens`, so documents never span shards. Empty input produces a store with no shards. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(
        _write_shards,
        broadcast_tokenizer(spark, tokenizer_path),
        folder,
        end_id,
        shard_tokens,
    )
    sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add each shard's global token offset as `start`."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    running_totals = with_running_totals(
        shards,
        [],
        "shard_no",
        {"end": F.col("n_tokens")},
        SHARDS_PER_TASK * TASKS_PER_BLOCK,
    )
    return running_totals.select(
        *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for every stored document. `ids` is packed as little-endian uint32."""
    shards = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark), "file")
    )
    return shards.mapInArrow(
        partial(_read_shards, qualify_path(spark, folder)), DOCUMENT_SCHEMA
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return (position, token_id) for each distinct in-range `position`, using random-access shard reads."""
    spark = positions.sparkSession
    range_bins = F.expr(
        f"explode(sequence(start DIV {SHARD_TOKENS}, (start + n_tokens - 1) DIV {SHARD_TOKENS}))"
    )
    shards = materialize(read_manifest(spark, folder).withColumn("span", range_bins))
    lookups = positions.selectExpr(
        "bigint(position) AS position", f"position DIV {SHARD_TOKENS} AS span"
    ).distinct()
    matched = lookup_join(lookups, shards, ["span"]).filter(
        "position >= start AND position < start + n_tokens"
    )
    sorted_lookups = matched.select("file", "start", "position").orderBy("position")
    return sorted_lookups.mapInArrow(
        partial(_read_tokens, qualify_path(spark, folder)),
        "position bigint, token_id bigint",
    )


def open_shard(folder: str, shard_file: str) -> pa.NativeFile:
    """Open a shard listed in the manifest for use with `CodeReader`. `folder` is the store's fully qualified path."""
    filesystem, path = resolve_filesystem(f"{folder}/{shard_file}")
    return filesystem.open_input_file(path)


def _write_shards(
    shared: Broadcast,
    folder: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for shard_index, (doc_ids, token_ids, offsets) in enumerate(
        _split_into_shards(encode_documents(shared, end_id, batches), shard_tokens)
    ):
        if not shard_index:
            make_folder(f"{folder}/shards")
        shard_file = (
            f"shards/{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}.dac"
        )
        filesystem, path = resolve_filesystem(f"{folder}/{shard_file}")
        with filesystem.open_output_stream(path) as sink:
            write_codes(sink, doc_ids, token_ids, offsets)
        manifest_entry = [
            [partition_id * SHARDS_PER_TASK + shard_index],
            [shard_file],
            [len(doc_ids)],
            [len(token_ids)],
        ]
        yield pa.record_batch(
            manifest_entry, ["shard_no", "file", "n_documents", "n_tokens"]
        )


def _split_into_shards(
    encoded_batches: Iterator[EncodedBatch], shard_tokens: int
) -> Iterator[EncodedBatch]:
    buffer, remaining_capacity = [], shard_tokens
    for doc_ids, token_ids, offsets in encoded_batches:
        start = 0
        while start < len(doc_ids):
            end = int(
                np.clip(
                    np.searchsorted(offsets, offsets[start] + remaining_capacity),
                    start + 1,
                    len(doc_ids),
                )
            )
            buffer.append(
                (
                    doc_ids[start:end],
                    token_ids[offsets[start] : offsets[end]],
                    np.diff(offsets[start : end + 1]),
                )
            )
            remaining_capacity = remaining_capacity - (offsets[end] - offsets[start])
            start = end
            if remaining_capacity <= 0:
                yield _concat_encoded_batches(buffer)
                buffer, remaining_capacity = [], shard_tokens
    if buffer:
        yield _concat_encoded_batches(buffer)


def _concat_encoded_batches(
    parts: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> EncodedBatch:
    doc_ids, token_ids, sizes = zip(*parts)
    return (
        pa.concat_arrays(doc_ids),
        np.concatenate(token_ids),
        sizes_to_offsets(np.concatenate(sizes)),
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        with open_shard(folder, shard["file"]) as source:
            reader = CodeReader(source)
            doc_ids, offsets = reader.documents()
            for rows in slice_by_size(np.diff(offsets), READ_TOKENS):
                bounds = offsets[rows.start : rows.stop + 1]
                token_ids = to_binary_array(
                    reader.tokens(int(bounds[0]), int(bounds[-1])), bounds - bounds[0]
                ).cast(pa.binary())
                columns = [
                    doc_ids[rows],
                    shard["start"] + bounds[:-1],
                    np.diff(bounds),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_file in batch["file"].unique():
            lookups = batch.filter(pc.equal(batch["file"], shard_file))
            with open_shard(folder, shard_file.as_py()) as source:
                token_ids = list(
                    map(
                        CodeReader(source).token,
                        pc.subtract(lookups["position"], lookups["start"]).to_pylist(),
                    )
                )
            yield pa.record_batch(
                {"position": lookups["position"], "token_id": token_ids}
            )
