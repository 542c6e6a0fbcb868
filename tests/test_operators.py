import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from searchlake.operators import packing
from searchlake.operators.components import connected_components
from searchlake.operators.frequent import frequent_values
from searchlake.operators.joins import null_safe_join, lookup_join, salted_join
from searchlake.operators.ordered import (
    first_rows_per_group,
    number_rows,
    with_running_totals,
    top_per_group,
)
from searchlake.operators.typos import find_typo_links
from searchlake.workspace import create_local_df
from tests import brute_force
from tests.support import (
    ADVERSARIAL_SPARK_CONFIG,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
)


@pytest.fixture
def many_tasks(spark):
    with settings(spark, ADVERSARIAL_SPARK_CONFIG):
        yield


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 500)
    return spark.range(40_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, many_tasks, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_supports_shuffle_hash_strategy(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS negated")
    joined_df = salted_join(skewed, lookup_df, ["key"], "left", strategy="shuffle_hash")
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_salting_distributes_hot_key_across_partitions(spark, many_tasks, skewed):
    joined_df = lookup_join(skewed, spark.range(500).toDF("key"), ["key"], "left")
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 40_000 / 4
    )


def test_lookup_join_broadcasts_small_lookup_without_size_statistics(spark, skewed):
    plan = get_physical_plan(
        lookup_join(skewed, spark.createDataFrame([(0,)], "key bigint"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_join_avoids_shuffling_large_lookup_for_small_input(spark):
    joined_df = lookup_join(
        spark.range(-2, 3),
        spark.range(5_000_000).withColumn("twice", F.col("id") * 2),
        ["id"],
        "left",
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(-2, None), (-1, None), (0, 0), (1, 2), (2, 4)])


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"], "full"),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


def test_running_totals_and_first_rows_across_blocks(spark):
    rng = random.Random(0)
    groups = {
        name: [
            (index, rng.randint(-5, 9))
            for index in sorted(rng.sample(range(-90, 400), 120))
        ]
        for name in "ab"
    }
    df = spark.createDataFrame(
        [(name, *row) for name, rows in groups.items() for row in rows],
        "name string, i long, x long",
    )
    expected = [
        (name, *row, running_total)
        for name, rows in groups.items()
        for row, running_total in zip(rows, accumulate(x for _, x in rows))
    ]
    assert_same_rows(
        with_running_totals(df, ["name"], "i", {"so_far": F.col("x")}, block_rows=16),
        expected,
    )
    assert_same_rows(
        first_rows_per_group(df, ["name"], "i", 50, block_rows=16),
        [(name, *row) for name in groups for row in groups[name][:50]],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks):
    assert_same_rows(
        number_rows(spark.range(1000), [F.desc("id")], "rank"),
        [(value, 1000 - value) for value in range(1000)],
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    _, pre_shuffle_plan = get_physical_plan(
        top_per_group(skewed, ["key"], ["id"], 3)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("capacity", "block_records"), [(20, 1000), (20, 7), (400, 5), (1, 16), (450, 1)]
)
def test_pack_records_matches_sequential_packing(
    spark, capacity, block_records, monkeypatch
):
    monkeypatch.setattr(packing, "BUCKET_BYTES", 300)
    rng = random.Random(capacity)
    sizes_by_file = {
        f"file {n}": rng.choices([0, 0, 1, 2, 3, 5, 8, 10, 20, 21, 450], k=record_count)
        for n, record_count in enumerate([1, 9, 400, 500])
    }
    sizes_by_file["even"] = [3] * 600
    parts = defaultdict(list)
    for name, sizes in sizes_by_file.items():
        for record_no, part_no in enumerate(
            brute_force.assign_part_numbers(sizes, capacity)
        ):
            parts[name, part_no].append(record_no)
    expected = [
        (*key, len(indices), indices[0], sum(sizes_by_file[key[0]][n] for n in indices))
        for key, indices in parts.items()
    ]
    rows = [
        (name, *record)
        for name, sizes in sizes_by_file.items()
        for record in enumerate(sizes)
    ]
    sizes = create_local_df(
        spark,
        rng.sample(rows, len(rows)),
        "file_name string, record_no bigint, size int",
    )
    assert_same_rows(packing.pack_records(sizes, capacity, block_records), expected)


def test_typo_links_connect_each_text_to_its_lowest_id_neighbour(spark):
    rng = random.Random(0)
    long_text = "".join(rng.choices("ab", k=400_000))
    short_texts = {
        (rng.choice("xy"), "".join(rng.choices("ab\0👗", k=rng.randint(0, 6))))
        for _ in range(900)
    }
    texts = [
        *sorted(short_texts),
        ("x", long_text),
        ("x", long_text[:999] + long_text[1000:]),
        ("x", long_text[::-1]),
    ]
    rng.shuffle(texts)
    ids = {text: text_id for text_id, text in enumerate(texts)}
    expected_pairs = {
        (max(ids[a], ids[b]), min(ids[a], ids[b]))
        for a, b in brute_force.find_typo_pairs(set(texts))
    }
    df = spark.createDataFrame(
        [(*text, text_id) for text, text_id in ids.items()],
        "language string, text string, id long",
    )
    links = set(collect_rows(find_typo_links(df.coalesce(1), "language", "text", "id")))
    assert links <= expected_pairs
    assert dict(sorted(links, reverse=True)) == dict(
        sorted(expected_pairs, reverse=True)
    )


def test_connected_components_on_chain_star_and_random_edges(spark, many_tasks):
    rng = random.Random(0)
    nodes = rng.sample(range(-(10**6), 10**6), 6000)
    chain = nodes[:2000]
    star = nodes[2000:4000]
    others = nodes[4000:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *(rng.sample(others, 2) for _ in range(900)),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(
            spark.createDataFrame([*edges, *edges[:9]], "a long, b long")
        )
    ):
        nodes_by_component[component].add(node)
    expected = {
        frozenset(group)
        for group in brute_force.find_connected_components(nodes, edges).values()
        if len(group) > 1
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected


@pytest.mark.parametrize(
    "order", [sorted, lambda values: random.Random(0).sample(values, len(values))]
)
def test_frequent_values_error_bounds_hold_for_any_input_order(spark, order):
    values = (
        [f"rare {n}" for n in range(9000)]
        + [f"common {n}" for n in range(12) for _ in range(40 * n)]
        + [""] * 500
    )
    true_counts = Counter(values)
    max_error = len(values) / 100
    df = spark.createDataFrame(
        [(value,) for value in order(values)] + [(None,)], "x string"
    ).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        estimates = {
            value: (estimate, total)
            for value, estimate, total in collect_rows(
                frequent_values(df, "x", one_in=50)
            )
        }
    assert {
        value for value, count in true_counts.items() if count >= 2 * max_error
    } <= estimates.keys()
    for value, (estimate, total) in estimates.items():
        assert (
            true_counts[value] >= max_error
            and 0 <= true_counts[value] - estimate <= max_error
            and total == len(values)
        )
