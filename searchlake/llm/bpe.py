"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a vocabulary table.

Tasks split texts into words, and each distinct word is tokenized once. Frequent words get their token ids from a
size-bounded broadcast. Rare words get theirs from a shuffle join, which has no hot keys, and are merged back by
position. Only the rare words and each document's compressed word ranks are shuffled.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.batches import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    sizes_to_offsets,
    split_batches,
)
from searchlake.llm.steps import materialize_with_shuffle_cleanup
from searchlake.llm.tables import document_key, sanitize_text
from searchlake.llm.tokens import (
    ID_TYPE,
    encode_texts,
    load_tokenizer,
    broadcast_tokenizer,
    find_word_boundaries,
)
from searchlake.workspace import create_local_df

# Pre-tokenizer pattern of the supported tokenizers: contractions, letters, single digits and other symbols.
TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
BROADCAST_BYTES = 32 << 20
BROADCAST_ROW_BYTES = 64
MAX_BROADCAST_WORD_BYTES = 256
# Sentinel rank for words that are not broadcast. Other ranks start at 1.
RARE_WORD_RANK = 0
TEXT_SLICE_BYTES = 4 << 20
RANK_SLICE_BYTES = 256 << 10
# Serializing a row to Arrow costs far more than joining it, so pack several tokens into each row.
TOKENS_PER_ROW = 12
KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"


def build_word_table(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (word, count, ids) for each distinct word, with token ids packed as little-endian 32-bit integers."""
    tokenizer_bc = _broadcast_word_tokenizer(documents, tokenizer_path)

    @F.arrow_udf("binary")
    def encode_words(words: pa.Array) -> pa.Array:
        ids = encode_texts(load_tokenizer(tokenizer_bc), words)
        return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy()).cast(
            pa.binary()
        )

    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word string, count bigint"
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", encode_words("word"))
    )


def encode_documents(
    documents: DataFrame, tokenizer_path: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, ids, packed_ids), matching the tokenizer's output for the full text.

    Requires a BPE tokenizer that marks word ends and drops whitespace. Special tokens are not added, but are
    recognised in the text. `packed_ids` holds `ids` as little-endian unsigned 32-bit integers. Null or blank text
    yields no ids. Each input row produces one output row, including duplicates and rows with a null id. Other columns
    are ignored. `broadcast_bytes` affects only the query plan, not the result.
    """
    table = materialize_with_shuffle_cleanup(
        build_word_table(documents, tokenizer_path)
    )
    is_frequent = _fits_broadcast(table, broadcast_bytes)
    ranked_words = (
        table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    frequent, frequent_ids = (
        broadcast(ranked_words[column].combine_chunks()) for column in ("word", "ids")
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    texts = texts.select(document_key().alias("key"), sanitize_text().alias("text"))

    rare_words = texts.mapInArrow(
        partial(_extract_rare_words, frequent),
        f"{KEY_SCHEMA}, position bigint, word string",
    )
    rare_words = rare_words.join(table.filter(~is_frequent).hint("merge"), "word")
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    rare_ids_by_doc = materialize_with_shuffle_cleanup(
        rare_words.groupBy("key").agg(ordered_ids.alias("fillings"))
    )

    word_ranks = texts.mapInArrow(
        partial(_encode_word_ranks, frequent), f"{KEY_SCHEMA}, draft binary"
    )
    joined = word_ranks.join(rare_ids_by_doc.hint("merge"), "key", "left").select(
        "key.doc_id", "draft", "fillings"
    )
    return joined.mapInArrow(
        partial(_resolve_token_ids, frequent_ids),
        "doc_id bigint, ids array<int>, packed_ids binary",
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace each row's `ids` array with its decoded `text`, matching the tokenizer with special tokens kept.

    The tokenizer must have no decoder, meaning its tokens are joined with spaces. Null and unknown ids are skipped,
    and a null or empty array decodes to an empty string. Other columns, except an existing `text`, are preserved and
    must be JSON-serializable. The vocabulary is broadcast, so each row's tokens stay contiguous with no shuffle.
    """
    tokenizer_bc = _broadcast_word_tokenizer(encoded, tokenizer_path)
    if json.loads(tokenizer_bc.value["definition"])["decoder"]:
        raise ValueError("only tokenizers without a decoder are supported")
    vocabulary = [
        (token_id, f" {piece}")
        for piece, token_id in load_tokenizer(tokenizer_bc).get_vocab().items()
    ]
    vocabulary_df = F.broadcast(
        create_local_df(encoded.sparkSession, vocabulary, "id bigint, piece string")
    )
    documents = encoded.drop("text").select(
        F.struct("*").withField("ids", F.lit(True)).alias("others"), "ids"
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(TOKENS_PER_ROW)
    )
    chunks = F.transform(
        starts,
        lambda start: F.array(
            *[F.get("ids", start + i) for i in range(TOKENS_PER_ROW)]
        ),
    )
    tokens = documents.select(F.to_json("others").alias("others"), chunks.alias("runs"))
    tokens = tokens.select(
        "others", F.posexplode_outer("runs").alias("position", "run")
    )
    piece_columns = [f"piece_{i}" for i in range(TOKENS_PER_ROW)]
    for i, column in enumerate(piece_columns):
        tokens = tokens.withColumn("id", F.col("run")[i]).join(
            vocabulary_df.toDF("id", column), "id", "left"
        )
    # Prepend passthrough columns to the first chunk as a JSON line. As Arrow columns they would add cost to every row.
    json_header = F.when(F.col("position") == 0, F.concat("others", F.lit("\n")))
    joined = tokens.select(
        "position", F.concat_ws("", json_header, *piece_columns).alias("piece")
    )
    joined = joined.mapInArrow(_regroup_exploded_rows, "joined string")
    passthrough = F.from_json(
        F.substring_index("joined", "\n", 1), documents.schema["others"].dataType
    ).alias("others")
    text = F.substr("joined", F.instr("joined", "\n") + 2).alias("text")
    return joined.select(passthrough, text).select("others.*", "text").drop("ids")


def _broadcast_word_tokenizer(df: DataFrame, path: str) -> Broadcast:
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, path)
    definition = json.loads(tokenizer_bc.value["definition"])
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    split = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    normalizes_per_word = all(
        step in WORDWISE_NORMALIZERS
        for step in normalizer.get("normalizers", [normalizer])
    )
    if (
        not normalizes_per_word
        or split.get("pattern") != {"Regex": TOKENIZER_PATTERN}
        or split.get("behavior") != "Removed"
    ):
        raise ValueError(
            f"{path} is not a tokenizer that encodes each word by itself and drops white space"
        )
    return tokenizer_bc


def _fits_broadcast(table: DataFrame, budget_bytes: int) -> Column:
    """Return a predicate selecting the most frequent words whose total size fits within `budget_bytes`."""
    is_short = F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    # Four buckets per doubling of the count, so at most 256 rows are collected.
    bucket = F.floor(4 * F.log2("count"))
    size = F.sum(F.octet_length("word") + F.octet_length("ids") + BROADCAST_ROW_BYTES)
    for bucket_id, bucket_bytes in sorted(
        table.filter(is_short).groupBy(bucket).agg(size).collect(), reverse=True
    ):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return is_short & (bucket > bucket_id)
    return is_short


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offset into that array.

    Splits only where the tokenizer must split under any Unicode version: at ASCII whitespace, and between a Latin
    letter and sentence punctuation. The tokenizer normalises each word and handles any finer splits.
    """
    data, text_offsets = get_string_buffers(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.append(True, ~in_word)
    is_boundary[text_offsets] = is_boundary[find_word_boundaries(data)] = True
    is_word_start = is_boundary[:-1] & in_word
    words = to_binary_array(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return words.cast(pa.string(), safe=False), np.searchsorted(
        np.flatnonzero(is_word_start), text_offsets
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
        yield pa.record_batch(
            _split_words(batch["text"])[0].value_counts().flatten(), ["word", "count"]
        )


def _extract_rare_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
        words, offsets = _split_words(batch["text"])
        rare_indices = np.flatnonzero(
            ~pc.is_in(words, frequent.value).to_numpy(zero_copy_only=False)
        )
        doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        columns = [
            batch["key"].take(doc_indices),
            rare_indices - offsets[doc_indices],
            words.take(rare_indices),
        ]
        yield pa.record_batch(columns, ["key", "position", "word"])


def _encode_word_ranks(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each document's word ranks. Bytes are grouped by significance, since the high bytes are zero."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
        words, offsets = _split_words(batch["text"])
        ranks = (
            pc.add(pc.index_in(words, frequent.value), 1)
            .fill_null(RARE_WORD_RANK)
            .to_numpy()
            .astype(ID_TYPE)
        )
        rank_bytes = ranks.view(np.uint8).reshape(-1, ID_TYPE.itemsize)
        compressed_ranks = [
            compress(doc_bytes.T.tobytes())
            for doc_bytes in np.split(rank_bytes, offsets[1:-1])
        ]
        yield pa.record_batch({"key": batch["key"], "draft": compressed_ranks})


def _resolve_token_ids(
    frequent_ids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches, "draft", RANK_SLICE_BYTES):
        buffers = [
            np.frombuffer(decompress(compressed), np.uint8)
            for compressed in batch["draft"].to_pylist()
        ]
        rank_bytes = [buffer.reshape(ID_TYPE.itemsize, -1).T for buffer in buffers]
        ranks = np.frombuffer(np.concatenate(rank_bytes).tobytes(), ID_TYPE)
        rare_ids = batch["fillings"].flatten()
        is_rare = ranks == RARE_WORD_RANK
        if is_rare.sum() != len(rare_ids):
            raise RuntimeError("the documents changed while they were encoded")
        lookup_indices = (
            np.where(is_rare, len(frequent_ids.value) + is_rare.cumsum(), ranks) - 1
        )
        data, word_offsets = get_string_buffers(
            pa.concat_arrays([frequent_ids.value, rare_ids]).take(lookup_indices)
        )
        ids = data.view(ID_TYPE)
        offsets = (
            word_offsets[sizes_to_offsets(list(map(len, rank_bytes)))]
            // ID_TYPE.itemsize
        )
        columns = [
            batch["doc_id"],
            to_list_array(ids.view(np.int32), offsets),
            to_binary_array(ids, offsets).cast(pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "ids", "packed_ids"])


def _regroup_exploded_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate exploded rows per document. Relies on row order, so only broadcast joins may follow the explode."""
    pending_docs, next_position = [], 0
    for batch in filter(len, batches):
        positions = batch["position"].to_numpy()
        if (
            (positions != 0)
            & (positions != np.append(next_position, positions[:-1] + 1))
        ).any():
            raise RuntimeError(
                "exploded rows were reordered before they were put back together"
            )
        next_position = positions[-1] + 1
        data, offsets = get_string_buffers(batch["piece"])
        continuation, *new_docs = np.split(
            data, offsets[np.flatnonzero(positions == 0)]
        )
        if pending_docs:
            pending_docs[-1].append(continuation)
        pending_docs += [[part] for part in new_docs]
        if len(pending_docs) > 1:
            yield pa.record_batch(
                {"joined": pa.array(map(b"".join, pending_docs[:-1]), pa.string())}
            )
            del pending_docs[:-1]
    if pending_docs:
        yield pa.record_batch(
            {"joined": pa.array(map(b"".join, pending_docs), pa.string())}
        )
