import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from searchlake.llm import near_duplicates
from searchlake.llm.near_duplicates import (
    HammingBall,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from searchlake.llm.queries import duplicate_groups
from searchlake.llm.simhash import (
    _block_table_masks,
    fingerprint_documents,
    hamming_similarity,
    find_near_fingerprints,
    summarize_neighbours,
)
from searchlake.operators.components import local_components
from searchlake.workspace import create_local_df
from tests.llm.corpus import (
    generate_clustered_fingerprints,
    documents,
    make_edge_case_rows,
    reference_clusters,
    reference_simhash,
    generate_text,
    signed,
)
from tests.support import (
    ADVERSARIAL_SPARK_CONFIG,
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
    collect_rows,
    settings,
    read_table_rows,
)

FINGERPRINTS = generate_clustered_fingerprints(seed=0)


def create_fingerprint_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "fingerprint bigint")


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    nodes, component_ids = local_components(
        *np.array([*edges, *zip(FINGERPRINTS, FINGERPRINTS)]).T, seed=0
    )
    return {
        node: nodes[component_ids == component_id].min()
        for node, component_id in zip(nodes.tolist(), component_ids)
    }


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_simhash(text, 4, False))
        for doc_id, text in {(row[0], row[1] or "") for row in rows}
    ]
    clusters = reference_clusters(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )
    rows_with_id = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_cluster = {
        clusters[fingerprint]: doc_id for doc_id, fingerprint in rows_with_id
    }
    return [
        (doc_id, fingerprint, min_id_by_cluster.get(clusters[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_weighted_fingerprints_match_reference_on_edge_cases(spark):
    fingerprints_df = fingerprint_documents(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        fingerprints_df,
        [
            (doc_id, signed(reference_simhash(text, 2, True)))
            for doc_id, text in set(make_edge_case_rows())
        ],
    )
    assert not any(
        operator in get_physical_plan(fingerprints_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_max_weight_shingles_do_not_overflow(spark):
    text = f"{'w' * 30} " * 10_000
    assert collect_rows(fingerprint_documents(documents(spark, [(1, text)]))) == [
        (1, signed(reference_simhash(text, 2, True)))
    ]


@pytest.mark.parametrize("doc_id", [1, None])
def test_duplicate_rows_do_not_change_fingerprint(spark, doc_id):
    text = generate_text(9, 1500)
    duplicates_df = documents(spark, [(doc_id, text)] * 300)
    assert collect_rows(fingerprint_documents(duplicates_df)) == [
        (doc_id, signed(reference_simhash(text, 2, True)))
    ]
    assert collect_rows(near_duplicate_groups(duplicates_df)) == [
        (doc_id, signed(reference_simhash(text, 4, False)), doc_id)
    ]


def test_hamming_similarity_is_fraction_of_matching_bits(spark):
    pairs_df = create_local_df(
        spark, [(5, 5), (0, -1), (0, 2**32 - 1)], "a bigint, b bigint"
    )
    assert collect_rows(
        pairs_df.select(hamming_similarity(F.col("a"), F.col("b")))
    ) == [(1.0,), (0.0,), (0.5,)]


@pytest.mark.parametrize("radius, tile_size", [(0, 1024), (3, 1024), (3, 7), (7, 40)])
def test_block_tables_find_each_pair_within_radius_once(spark, radius, tile_size):
    neighbours_df = find_near_fingerprints(
        create_fingerprint_df(spark, [*FINGERPRINTS, *FINGERPRINTS, None]),
        radius,
        tile_size,
    )
    expected = [
        (a, b)
        for a in FINGERPRINTS
        for b in FINGERPRINTS
        if 0 < hamming_distance(a, b) <= radius
    ]
    assert sorted(
        (row.fingerprint, neighbour)
        for row in neighbours_df.collect()
        for neighbour in row.near
    ) == sorted(expected)


def test_block_key_width_grows_with_fingerprint_count():
    layouts = [_block_table_masks(count, 3) for count in (1000, 10**6, 10**10)]
    assert [
        (len(tables), min(mask.bit_count() for mask, _ in tables)) for tables in layouts
    ] == [
        (4, 16),
        (10, 25),
        (35, 36),
    ]


def test_summary_reports_neighbour_count_and_nearest_neighbour(spark):
    summary_df = summarize_neighbours(
        create_fingerprint_df(spark, [0b0000, 0b0001, 0b0010, 0b1110, 0xFF00]), radius=2
    )
    assert sorted(collect_rows(summary_df)) == [
        (0b0000, 2, 0b0001),
        (0b0001, 2, 0),
        (0b0010, 3, 0),
        (0b1110, 1, 0b0010),
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_connected_components_match_all_pairs_reference(spark, radius):
    edges = collect_rows(
        link_fingerprints(create_fingerprint_df(spark, FINGERPRINTS), radius)
    )
    assert find_connected_components(edges) == reference_clusters(FINGERPRINTS, radius)


@pytest.mark.parametrize("planned_for", [0, 10**10])
def test_find_edges_handles_split_batches_and_low_memory_limits(
    spark, monkeypatch, planned_for
):
    monkeypatch.setattr(near_duplicates, "VARIANTS_AT_ONCE", 2000)
    monkeypatch.setattr(near_duplicates, "LINKS_AT_ONCE", 500)
    hamming_ball = HammingBall(2, planned_for)
    batches = (
        hamming_ball.emit(create_fingerprint_df(spark, FINGERPRINTS))
        .toArrow()
        .sort_by("bucket")
        .to_batches(301)
    )
    edges = pa.Table.from_batches(near_duplicates._find_edges(hamming_ball, 4, batches))
    assert find_connected_components(
        list(zip(*edges.to_pydict().values()))
    ) == reference_clusters(FINGERPRINTS, 4)


def test_clusters_and_deduplicates_edge_cases_and_near_duplicates(spark):
    original_words = generate_text(7, 900).split()
    edited_rows = [
        (2000 + i, " ".join([*original_words[:i], "CHANGED", *original_words[i + 1 :]]))
        for i in range(0, 900, 30)
    ]
    rows = [
        *make_edge_case_rows(),
        *edited_rows,
        *((3000 + i, generate_text(8, 60)) for i in range(100)),
    ]
    expected = expected_clusters(rows)
    assert len({row[1] for row in expected if row[2] == 2000}) > 5
    with settings(spark, ADVERSARIAL_SPARK_CONFIG):
        clusters_df = near_duplicate_groups(documents(spark, rows))
        assert_same_rows(
            clusters_df,
            [
                (doc_id, signed(fingerprint), canonical_id)
                for doc_id, fingerprint, canonical_id in expected
            ],
        )
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, rows).columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id, _, canonical_id in expected if doc_id == canonical_id],
    )


def test_clusters_match_reference_on_sample_data(spark):
    expected = expected_clusters(read_table_rows(get_data_dir("sf0.001"), "documents"))
    clusters_df = duplicate_groups(spark, get_data_dir("sf0.001"))
    assert_same_rows(
        clusters_df,
        [
            (doc_id, f"{fingerprint:016x}", canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )


def test_empty_input_returns_no_clusters(spark):
    empty_df = documents(spark, [])
    assert (
        not near_duplicate_groups(empty_df).collect()
        and not drop_near_duplicates(empty_df).collect()
    )
    assert not summarize_neighbours(fingerprint_documents(empty_df)).collect()
