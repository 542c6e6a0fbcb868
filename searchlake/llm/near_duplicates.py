"""Near-duplicate detection using meet-in-the-middle hashing of SimHash fingerprints.

Two fingerprints are within a Hamming radius if and only if flipping up to half that many bits in each can make them
equal. Each distinct fingerprint therefore emits all such variants, and fingerprints that share a variant are linked.

Variants are partitioned by a bucket key, the XOR of their bit fields. A fingerprint's variants in the same bucket are
shuffled as a single row and expanded by the receiving task: at radius 4, 137 rows represent 2,081 variants. Every bit
contributes to the bucket key, which limits skew by spreading dense groups of near-duplicates over many tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slice_by_size,
)
from searchlake.llm.simhash import BITS, simhash
from searchlake.llm.tables import document_key, sanitize_text
from searchlake.operators.components import connected_components, local_components
from searchlake.operators.hashing import splitmix64
from searchlake.operators.joins import lookup_join
from searchlake.operators.ordered import top_per_group
from searchlake.workspace import materialize, get_shuffle_partitions

# A larger radius would generate more than 679,121 variants per fingerprint.
MAX_RADIUS = 8
MIN_BUCKET_BITS = 16
VARIANTS_PER_BUCKET = 1 << 16
VARIANTS_AT_ONCE = 1 << 21
LINKS_AT_ONCE = 1 << 19


class HammingBall:
    """All masks that flip up to `max_flips` bits, grouped by how they change a fingerprint's bucket key."""

    def __init__(self, max_flips: int, num_fingerprints: int) -> None:
        bits = [1 << bit for bit in range(BITS)]
        masks = np.array(
            [
                sum(subset)
                for size in range(max_flips + 1)
                for subset in combinations(bits, size)
            ],
            np.uint64,
        )
        self.bucket_bits = max(
            MIN_BUCKET_BITS,
            (num_fingerprints * len(masks) // VARIANTS_PER_BUCKET).bit_length(),
        )
        self.fields = range(0, BITS, self.bucket_bits)
        bucket_deltas = np.bitwise_xor.reduce(
            [masks >> shift for shift in self.fields]
        ) & ((1 << self.bucket_bits) - 1)
        self.masks = masks[np.argsort(bucket_deltas, kind="stable")]
        self.moves, self.sizes = np.unique(bucket_deltas, return_counts=True)
        self.starts = sizes_to_offsets(self.sizes)[:-1]

    def emit(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each fingerprint into one (fingerprint, move, bucket) row per bucket containing its variants."""
        fields = [F.shiftrightunsigned("fingerprint", shift) for shift in self.fields]
        base_bucket = reduce(lambda a, b: a.bitwiseXOR(b), fields).bitwiseAND(
            (1 << self.bucket_bits) - 1
        )
        bucket_deltas = F.posexplode(
            F.from_json(F.lit(str(self.moves.tolist())), "array<bigint>")
        ).alias("move", "change")
        exploded = fingerprints.select("fingerprint", bucket_deltas)
        return exploded.select(
            "fingerprint",
            "move",
            base_bucket.bitwiseXOR(F.col("change")).alias("bucket"),
        )

    def expand(self, fingerprints: np.ndarray, delta_indices: np.ndarray) -> np.ndarray:
        """Expand rows from `emit` into a 2 x N array of variants and their source fingerprints."""
        sources = np.repeat(fingerprints, self.sizes[delta_indices])
        return np.stack(
            [
                sources
                ^ self.masks[
                    concat_ranges(self.starts[delta_indices], self.sizes[delta_indices])
                ],
                sources,
            ]
        )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each distinct (doc_id, text).

    Fingerprints are unweighted SimHashes of the full text, linked when their Hamming distance is at most `radius`.
    `component_id` is the smallest doc_id in the connected component. Null and empty texts have fingerprint 0 and are
    linked like any other. Rows with a null id are grouped too; `component_id` is null only if every id in the group
    is null. Empty input produces empty output. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    grouped = lookup_join(
        fingerprints, _find_representatives(fingerprints, radius), ["fingerprint"]
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing the smallest id and preserving all columns."""
    representatives = (
        _find_representatives(_compute_fingerprints(documents, shingle_words), radius)
        .selectExpr("leader AS key")
        .distinct()
    )
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    # Deduplicating rows with the same id and text shares a shuffle with the join.
    deduplicated = top_per_group(
        rows, ["key"], [F.xxhash64(F.col("row").dropFields("text").cast("string"))], 1
    )
    return deduplicated.join(representatives.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (a, b) over distinct fingerprints, with the same connectivity as all pairs within `radius` bits.

    Each task returns a spanning forest of its verified pairs, which avoids quadratic output for dense groups.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    ball = HammingBall((radius + 1) // 2, fingerprints.count())
    # The materialised fingerprints are small, but each explodes into over a hundred rows, so repartition first.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    bucketed = (
        ball.emit(repartitioned).repartition("bucket").sortWithinPartitions("bucket")
    )
    return bucketed.mapInArrow(partial(_find_edges, ball, radius), "a bigint, b bigint")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        simhash(
            documents, document_key(), sanitize_text(), shingle_words, weighted=False
        )
    )


def _find_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (fingerprint, leader), mapping each distinct fingerprint to the key of its group's first document."""
    # Deduplicate identical fingerprints before generating variants.
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(link_fingerprints(distinct, radius)).toDF(
        "fingerprint", "component"
    )
    with_components = distinct.join(components, "fingerprint")
    representatives = materialize(
        with_components.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    )
    with_representatives = distinct.join(
        lookup_join(components, representatives, ["component"]), "fingerprint", "left"
    )
    return materialize(
        with_representatives.select(
            "fingerprint", F.coalesce("leader", "first.key").alias("leader")
        )
    )


def _find_edges(
    ball: HammingBall, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pair_buffer, num_pairs = [], 0
    for fingerprints, delta_indices in _iter_complete_buckets(batches):
        for variants in _generate_variants(ball, fingerprints, delta_indices):
            pair_buffer.append(_find_verified_pairs(*variants, radius))
            num_pairs += pair_buffer[-1].shape[1]
            if num_pairs >= LINKS_AT_ONCE:
                yield _build_spanning_forest(pair_buffer)
                pair_buffer, num_pairs = [], 0
    if num_pairs:
        yield _build_spanning_forest(pair_buffer)


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by bucket so that no bucket is split across batches."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in ("bucket", "fingerprint", "move")],
            ]
        )
        complete, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete[1].view(np.uint64), complete[2]
    yield buffer[1].view(np.uint64), buffer[2]


def _generate_variants(
    ball: HammingBall, fingerprints: np.ndarray, delta_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield all variants of the rows in bounded batches, hash-partitioned so that equal variants stay together."""
    slices = slice_by_size(ball.sizes[delta_indices], VARIANTS_AT_ONCE)
    if len(slices) == 1:
        yield ball.expand(fingerprints, delta_indices)
        return
    for partition in range(len(slices)):
        expanded = (
            ball.expand(fingerprints[rows], delta_indices[rows]) for rows in slices
        )
        yield np.hstack(
            [
                chunk[:, splitmix64(chunk[0], 0) % len(slices) == partition]
                for chunk in expanded
            ]
        )


def _find_verified_pairs(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> np.ndarray:
    """Pair fingerprints that share a variant with the one closest to that variant, keeping pairs within `radius`.

    Any two fingerprints within the radius share a variant at most `radius // 2` bits from one of them. The fingerprint
    closest to that variant is within the radius of both, so these pairs give the same connectivity as all pairs.
    """
    order = np.argsort(variants)
    is_run_start = run_starts(variants[order])
    collision_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    variants = variants[collision_indices]
    sources = sources[collision_indices]
    is_run_start = run_starts(variants)
    distances = np.bitwise_count(variants ^ sources).astype(np.int64)
    closest_indices = (
        np.minimum.reduceat(
            distances << 32 | np.arange(len(sources)), np.flatnonzero(is_run_start)
        )
        & 0xFFFFFFFF
    )
    closest_sources = sources[closest_indices][np.cumsum(is_run_start) - 1]
    is_match = (closest_sources != sources) & (
        np.bitwise_count(closest_sources ^ sources) <= radius
    )
    return np.stack([closest_sources[is_match], sources[is_match]])


def _build_spanning_forest(pairs: list[np.ndarray]) -> pa.RecordBatch:
    nodes, roots = local_components(*np.hstack(pairs).view(np.int64), seed=0)
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
