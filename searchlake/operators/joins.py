"""Join large DataFrames to lookup tables on skewed keys."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.operators.bundles import BUNDLE_COLUMN, bundle_columns, unbundle_columns
from searchlake.workspace import materialize, get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
PREFILTER_RATIO = 20
BUCKETS_PER_TASK = 16
KEY_HASH = "_key_hash"
# Maximum number of rows in a key bitmap (one 64-bit word each), regardless of data size.
BITMAP_WORDS = 1 << 20
# A task that both aggregates and joins buffers its rows several times, so going far above this causes spills.
ROWS_PER_TASK = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold.

    The estimate is based on the input files and ignores `explode`, so materialize an exploded DataFrame first.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` that has few rows per key. `how` is inner, left, left_semi or left_anti.

    A lookup within the broadcast threshold is broadcast. Otherwise it is materialized to get its actual size and
    checked again. If it is still too large, a shuffle join is used, with hot keys salted by a hash of the
    `spread_by` columns (all columns by default). Hot keys are detected by sampling `key_source`, which can be any
    DataFrame that contains all keys of `rows` with a similar distribution and is cheaper to read.
    """
    keys = list(keys)
    key_source = rows if key_source is None else key_source
    lookup = _prepare_lookup(lookup, key_source, keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if rows.isStreaming:
        return rows.join(lookup, keys, how)
    return salted_join(
        rows, lookup, keys, how, key_source=key_source, spread_by=spread_by
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Shuffle-join to a large lookup, salting hot keys as in `lookup_join`. `strategy` is merge or shuffle_hash."""
    hot_keys = _find_hot_keys(rows if key_source is None else key_source, keys)
    spread_by = spread_by or rows.columns
    rows, lookup, keys = _salt_hot_keys(rows, lookup, keys, hot_keys, spread_by)
    # The hint prevents Spark from broadcasting `rows`, whose size has not been checked.
    return rows.join(lookup.hint(strategy), [KEY_HASH, *keys], how).drop(
        KEY_HASH, "_salt"
    )


def max_per_group(rows: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return the maximum of each of `value_columns`, grouped by all other columns."""
    return rows.groupBy(*rows.drop(*value_columns).columns).agg(
        *[F.max(name).alias(name) for name in value_columns]
    )


def max_per_group_with_lookup(
    rows: DataFrame,
    value_columns: Sequence[str],
    lookup: DataFrame,
    keys: Sequence[str],
    bundled: Sequence[str] = (),
) -> DataFrame:
    """Apply `max_per_group` and a left `lookup_join`, sharing one shuffle between the aggregation and the join.

    `keys` is a subset of the grouping columns, highest cardinality first. `bundled` lists other grouping columns
    that hold short strings and are bundled for the shuffle.
    """
    # A file scan already has an accurate size. Materializing it only helps if `rows` is small enough to prefilter it.
    if not _is_file_scan(lookup) or fits_broadcast(rows):
        lookup = _prepare_lookup(lookup, rows, keys)
    group_columns = rows.drop(*value_columns).columns
    if fits_broadcast(lookup):
        return max_per_group(rows, value_columns).join(
            F.broadcast(lookup), list(keys), "left"
        )
    row_count, hot_keys = _profile_keys(rows, keys)
    # Salting must not split a group, so pre-aggregate to reduce skewed groups on the map side.
    if hot_keys and _find_hot_keys(rows, group_columns):
        rows = max_per_group(rows, value_columns)
    rows, lookup, keys = _salt_hot_keys(rows, lookup, keys, hot_keys, group_columns)
    rows = bundle_columns(rows.drop(KEY_HASH), bundled)
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    # This generator stops predicate pushdown on bundled columns, while still filtering before the shuffle. If pushed
    # further, the filter would inline the bundle expression four times, generating more code than the JVM will compile.
    rows = rows.withColumn(BUNDLE_COLUMN, F.explode(F.array(BUNDLE_COLUMN)))
    rows = (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows.repartition(*keys)
    )
    grouped = max_per_group(rows, value_columns)
    return unbundle_columns(
        grouped.join(lookup.drop(KEY_HASH).hint("merge"), keys, "left"), bundled
    ).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, aggregate: Column, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column for each name in `groups` with `aggregate` computed over its grouping keys, in one shuffle.

    Each key list must extend the previous one, and keys must not be null. Skewed groups are aggregated separately
    and broadcast so that their rows can be spread across partitions. `rows` should be materialized.
    """
    partition_hashes, hot_aggregates = [], {}
    for name, keys in groups.items():
        hot_hashes = [key_hash for key_hash, _ in _find_hot_keys(rows, keys)]
        is_hot = F.xxhash64(*keys).isin(hot_hashes)
        partition_hashes.append(F.when(~is_hot, F.xxhash64(*keys)))
        if not hot_hashes:
            break
        hot_aggregates[name] = (
            rows.filter(is_hot).groupBy(*keys).agg(aggregate.alias("_whole"))
        )
    bucket = shuffle_bucket(
        rows, F.coalesce(*partition_hashes, F.xxhash64(*rows.columns))
    )
    result = rows.withColumn("_lane", bucket).repartition("_lane")
    # Process the finest grouping first so that all windows share one sort.
    for name, keys in reversed(groups.items()):
        result = result.withColumn(
            name, aggregate.over(Window.partitionBy(keys[0], "_lane", *keys[1:]))
        )
    for name, aggregate_df in hot_aggregates.items():
        result = result.join(F.broadcast(aggregate_df), list(groups[name]), "left")
        result = result.withColumn(name, F.coalesce("_whole", name)).drop("_whole")
    return result.select(*rows.columns, *groups)


def shuffle_bucket(rows: DataFrame, key_hash: Column) -> Column:
    """Return a bucket ID for partitioning `rows`, which takes less shuffle space than the full hash."""
    return F.pmod(
        key_hash, BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )


def split_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `other_df`, without shuffling `rows`.

    Matching is null-safe, and `keys` must have the same types on both sides. Membership is tested with a bitmap of
    key hashes, so the first DataFrame includes false positives, increasingly so as tens of millions of keys
    saturate the bitmap.
    """
    key_hash = F.xxhash64(*keys)
    word = F.pmod(F.shiftright(key_hash, 6), BITMAP_WORDS).alias("_word")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = other_df.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    joined = rows.select("*", word).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def prefilter_lookup(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large lookup to the keys in `rows`, if `rows` is much smaller and its keys can be broadcast.

    A small batch then only needs to scan the lookup rather than shuffle it.
    """
    if rows.isStreaming or fits_broadcast(lookup) or not fits_broadcast(rows):
        return lookup
    if _estimated_bytes(lookup) < PREFILTER_RATIO * _estimated_bytes(rows):
        return lookup
    # The size estimate for `rows` ignores any upstream `explode`, so materialize the keys to get their actual size.
    distinct_keys = materialize(rows.select(*keys).distinct())
    return (
        lookup.join(F.broadcast(distinct_keys), list(keys), "left_semi")
        if fits_broadcast(distinct_keys)
        else lookup
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping one copy of each key. Right joins are not supported."""
    left, right, keys = (
        _with_key_hash(left, keys),
        _with_key_hash(right, keys),
        [KEY_HASH, *keys],
    )
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()],
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(KEY_HASH, *right_aliases.values())


def _prepare_lookup(
    lookup: DataFrame, key_source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        lookup
        if fits_broadcast(lookup)
        else materialize(prefilter_lookup(lookup, key_source, keys))
    )


def _salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: list[tuple[int, int]],
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with KEY_HASH added, and the join keys, which include `_salt` if any key is hot."""
    rows = _with_key_hash(rows, keys)
    lookup = _with_key_hash(lookup, keys)
    if not hot_keys:
        return rows, lookup, list(keys)
    # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
    hashes, salt_counts = zip(*hot_keys)
    hot_keys_df = F.broadcast(
        rows.sparkSession.createDataFrame(
            pa.table({KEY_HASH: hashes, "_salts": salt_counts})
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # The salt is deterministic, so a retried task sends every row to the same partition.
    salted = rows.join(hot_keys_df, KEY_HASH, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys_df, KEY_HASH, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"]


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is a plain file scan with no transformations."""
    return df._jdf.queryExecution().optimizedPlan().children().isEmpty() and bool(
        df.inputFiles()
    )


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add KEY_HASH. Using it as the leading join key avoids most string comparisons in a sort-merge join."""
    return df.withColumn(KEY_HASH, F.xxhash64(*keys))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return (key hash, salt count) for each key that would fill more than half a shuffle partition."""
    return _profile_keys(rows, keys)[1]


def _profile_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[float, list[tuple[int, int]]]:
    """Estimate the row count and hot keys (see `_find_hot_keys`) from a single sample."""
    num_slices = 2 * get_shuffle_partitions(rows.sparkSession)
    counts = (
        _with_key_hash(rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0), keys)
        .rollup(KEY_HASH)
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).limit(num_slices + 1).collect())
    sample_size = top_counts.pop(None, 0)
    rows_per_slice = sample_size / num_slices
    hot_keys = [
        (key, math.ceil(count / rows_per_slice))
        for key, count in top_counts.items()
        if count > rows_per_slice
    ]
    return sample_size / HOT_KEY_SAMPLE_FRACTION, hot_keys
