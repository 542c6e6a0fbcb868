"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level holds the lookup keys. The second holds the corpus keys that are false positives of the first, the
third holds the lookup keys that are false positives of the second, and so on until a level has no false positives.
A key is in the lookup set if it passes an odd number of levels. The result is exact for every corpus key and costs a
few bytes per lookup key. The corpus is only scanned, never joined or shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm.batches import to_list_array, sizes_to_offsets
from searchlake.operators.hashing import splitmix64
from searchlake.workspace import materialize

CASCADE_BYTES = 128 << 20
# Each hash function halves a level's false positive rate.
LATER_HASHES = 4
MIN_LEVEL_WORDS = 8
MAX_LEVELS = 64

# (number of hash functions, bit array stored as 64-bit words)
Level = tuple[int, np.ndarray]


def with_matched_keys(
    df: DataFrame, lookup_keys: DataFrame, cascade_bytes: int = CASCADE_BYTES
) -> DataFrame:
    """Add `hits`: the strings in each row's `keys` array that match a `key` in `lookup_keys`. Nulls are not allowed.

    The cascade size is estimated from key counts before it is built. If it would exceed `cascade_bytes`, the keys are
    hash-partitioned into shards, each with its own cascade and its own pass over `df`.
    """
    lookup_keys = materialize(lookup_keys.select("key").distinct())
    n_lookup_keys = lookup_keys.count()
    n_corpus_keys = df.agg(F.sum(F.size("keys"))).first()[0] or 0
    # Use enough hash functions that the first level's false positives do not outnumber the lookup keys.
    first_hashes = max(
        LATER_HASHES, (n_corpus_keys // max(n_lookup_keys, 1)).bit_length()
    )
    n_shards = math.ceil(
        8
        * _filter_word_count(n_lookup_keys, first_hashes + 2 * LATER_HASHES)
        / cascade_bytes
    )
    df = df.withColumn("hits", F.array().cast("array<string>"))
    for shard in range(n_shards):
        df = materialize(df) if shard else df
        keys = F.filter("keys", lambda key: F.pmod(F.hash(key), n_shards) == shard)
        corpus_keys = df.select(F.explode(keys).alias("key"))
        levels = build_cascade(
            lookup_keys.filter(F.pmod(F.hash("key"), n_shards) == shard),
            corpus_keys,
            first_hashes,
        )
        levels_passed = _count_levels_passed(df.sparkSession, levels, keys)
        hits = F.array_compact(
            F.zip_with(
                keys, levels_passed, lambda key, count: F.when(count % 2 == 1, key)
            )
        )
        df = df.withColumn("hits", F.concat("hits", hits))
    return df


def build_cascade(
    lookup_keys: DataFrame, corpus_keys: DataFrame, first_hashes: int
) -> list[Level]:
    """Build the levels that separate the distinct `lookup_keys` from other `corpus_keys`, which may have duplicates."""
    levels = [_build_level(lookup_keys, lookup_keys.count(), first_hashes)]
    # Only the few distinct keys that pass the first level are compared with the lookup keys.
    candidates = materialize(_filter_by_level(corpus_keys, levels[0]).distinct())
    inserted_keys = lookup_keys
    false_positives = materialize(candidates.subtract(lookup_keys))
    while count := false_positives.count():
        if len(levels) == MAX_LEVELS:
            raise RuntimeError(
                "a listed key and another key have the same 128-bit hash"
            )
        levels.append(_build_level(false_positives, count, LATER_HASHES, len(levels)))
        inserted_keys, false_positives = false_positives, materialize(
            _filter_by_level(inserted_keys, levels[-1], len(levels) - 1)
        )
    return levels


def _filter_word_count(keys: int, hashes: int) -> int:
    return max(MIN_LEVEL_WORDS, math.ceil(keys * hashes / math.log(2) / 64))


def _digest(key: Column) -> Column:
    return F.struct(
        F.xxhash64(key).alias("low"), F.xxhash64(F.lit(1), key).alias("high")
    )


def _split_digests(digests: pa.StructArray) -> np.ndarray:
    return np.stack([half.to_numpy() for half in digests.flatten()]).view(np.uint64)


def _bit_positions(
    digest_halves: np.ndarray, depth: int, hash_index: int, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for one hash function of the level at `depth`."""
    hash_values = splitmix64(
        splitmix64(digest_halves[0], depth) + digest_halves[1], hash_index
    )
    return ((hash_values >> 6) % words).astype(np.int64), np.uint64(1) << (
        hash_values & 63
    )


def _build_level(keys: DataFrame, n_keys: int, hashes: int, depth: int = 0) -> Level:
    bits = np.zeros(_filter_word_count(n_keys, hashes), np.int64)
    digests = keys.select(_digest(F.col("key")).alias("digest"))
    bit_masks = digests.mapInArrow(
        partial(_set_bits, hashes, depth, len(bits)), "word bigint, bits bigint"
    )
    # Collects at most one row per 64-bit word of the filter.
    merged = bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return hashes, bits.view(np.uint64)


def _set_bits(
    hashes: int, depth: int, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digest_halves = _split_digests(batch["digest"])
        for hash_index in range(hashes):
            word_indices, bit_masks = _bit_positions(
                digest_halves, depth, hash_index, words
            )
            yield pa.record_batch(
                {"word": word_indices, "bits": bit_masks.view(np.int64)}
            )


def _filter_by_level(keys: DataFrame, level: Level, depth: int = 0) -> DataFrame:
    return keys.filter(
        _count_levels_passed(keys.sparkSession, [level], F.array("key"), depth)[0] == 1
    )


def _count_levels_passed(
    spark: SparkSession, levels: list[Level], keys: Column, start_depth: int = 0
) -> Column:
    """Count the `levels` that each key in an array passes before it is first rejected."""
    levels_bc = spark.sparkContext.broadcast(levels)

    @F.arrow_udf("array<int>")
    def probe_cascade(digests: pa.Array) -> pa.Array:
        digest_halves = _split_digests(digests.flatten())
        candidates = np.arange(digest_halves.shape[1])
        levels_passed = np.zeros(digest_halves.shape[1], np.int32)
        for depth, (hashes, bits) in enumerate(levels_bc.value, start_depth):
            for hash_index in range(hashes):
                word_indices, bit_masks = _bit_positions(
                    digest_halves[:, candidates], depth, hash_index, len(bits)
                )
                candidates = candidates[bits[word_indices] & bit_masks != 0]
            levels_passed[candidates] += 1
        return to_list_array(
            levels_passed, sizes_to_offsets(digests.value_lengths().to_numpy())
        )

    return probe_cascade(F.transform(keys, _digest))
