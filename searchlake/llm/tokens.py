"""Tokenization with the `tokenizers` library, using a per-worker cache of token ids for previously seen words."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from searchlake.llm.batches import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    sizes_to_offsets,
    split_batches,
    slice_by_text_size,
)

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 6 << 20
REMEMBERED_BYTES = 8 << 20
ENCODE_BATCH_BYTES = 128 << 10

WHITESPACE_BYTES = b" \n"
PUNCTUATION_BYTES = b".,;:!?"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local tokenizer file to the executors. Its size depends on the vocabulary, not the corpus."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def load_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Load the broadcast tokenizer with truncation and padding disabled, parsing it once per process."""
    state = tokenizer_broadcast.value
    if "tokenizer" not in state:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(state["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        state["tokenizer"] = tokenizer
    return state["tokenizer"]


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode each text as token ids without adding special tokens."""
    encoded_batches = [pa.array([], pa.list_(pa.uint32()))]
    for rows in slice_by_text_size(texts, ENCODE_BATCH_BYTES):
        token_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        sizes = np.fromiter(map(len, token_ids), np.int64)
        encoded_batches.append(
            to_list_array(
                np.fromiter(chain.from_iterable(token_ids), ID_TYPE),
                sizes_to_offsets(sizes),
            )
        )
    return pa.concat_arrays(encoded_batches)


def encode_documents(
    tokenizer_broadcast: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (doc ids, token ids, offsets) for each slice of (doc_id, text) rows, appending `end_id` to each text."""
    state = tokenizer_broadcast.value
    for batch in split_batches(batches, "text", SLICE_BYTES):
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(
                load_tokenizer(tokenizer_broadcast), json.loads(state["definition"])
            )
        token_ids, offsets = state["encoder"].encode(batch["text"])
        yield batch["doc_id"], np.insert(
            token_ids, offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


class CachingEncoder:
    """Encoder that splits texts at pre-tokenizer boundaries and calls the tokenizer only on cache misses.

    Safe boundaries are known only for byte-level BPE with the default split regex. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, definition: dict) -> None:
        self.tokenizer = tokenizer
        self.cuts_words = _splits_like_byte_level(definition)
        self.words = pa.array([], pa.large_binary())
        self.ids = encode_texts(tokenizer, self.words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_words:
            is_boundary[find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self.words)
        pool = pa.default_memory_pool()
        # The hash table is the worker's largest allocation, so release unused memory before and after building it.
        pool.release_unused()
        dict_encoded = pa.concat_arrays(
            [self.words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        pool.release_unused()
        new_words = dict_encoded.dictionary[n_cached:].cast(pa.large_string())
        lookup_table = pa.concat_arrays(
            [self.ids, encode_texts(self.tokenizer, new_words)]
        )
        # Frequent words tend to appear early, so retain the earliest entries when the cache is full.
        n_retained = (
            np.searchsorted(
                get_string_buffers(dict_encoded.dictionary)[1],
                REMEMBERED_BYTES,
                "right",
            )
            - 1
        )
        self.words, self.ids = (
            dict_encoded.dictionary[:n_retained],
            lookup_table[:n_retained],
        )
        token_ids = lookup_table.take(dict_encoded.indices[n_cached:])
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)


def _splits_like_byte_level(definition: dict) -> bool:
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        definition["normalizer"]
        or not expected_config.items() <= (definition["pre_tokenizer"] or {}).items()
    ):
        return False
    return not definition["model"].get("dropout") and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & {*WHITESPACE_BYTES, *PUNCTUATION_BYTES}
        for token in definition["added_tokens"]
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that no byte-level token can span.

    A boundary is a space or newline after a visible character, or punctuation after a letter.
    """
    candidates = np.flatnonzero(
        reduce(
            np.logical_or,
            (data[3:] == byte for byte in WHITESPACE_BYTES + PUNCTUATION_BYTES),
        )
    )
    prev3, prev2, prev1, current = (data[shift:][candidates] for shift in range(4))
    case_folded = prev1 | 0x20
    # 0xC3 is the lead byte of Latin-1 letters, and of the multiplication and division signs, which fold to 0xB7.
    after_letter = (case_folded >= ord("a")) & (case_folded <= ord("z")) | (
        prev2 == 0xC3
    ) & (case_folded != 0xB7)
    # Non-ASCII whitespace has lead byte 0xC2, 0xE1, 0xE2 or 0xE3.
    after_visible = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 >= 0xC3)
        | (prev3 == 0xE0)
        | (prev3 >= 0xE4)
    )
    return candidates[after_letter | after_visible & (current <= 0x20)] + 3
