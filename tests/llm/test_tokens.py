import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from searchlake.llm import tokens
from searchlake.llm.bpe import decode_documents, encode_documents, build_word_table
from searchlake.llm.dac import CodeReader, find_optimal_widths, write_codes
from searchlake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from searchlake.llm.packing_plan import (
    fit_counts,
    enumerate_full_patterns,
    pack_residuals,
    plan_sequences,
)
from searchlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, stored_tokens
from searchlake.llm.token_store import (
    read_manifest,
    read_token_store,
    read_tokens_at,
    write_token_store,
)
from searchlake.llm.tokens import CachingEncoder, resolve_tokenizer_path
from searchlake.workspace import create_local_df
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    settings,
    read_table_rows,
)

SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("memory", [200, 1 << 20])
def test_caching_encoder_matches_reference_tokenizer(name, memory, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", memory)
    tokenizer = load_reference_tokenizer(name)
    encoder = CachingEncoder(tokenizer, json.loads(tokenizer.to_str()))
    assert encoder.cuts_words == (name == BYTE_TOKENIZER)
    for texts in (
        ["", ""],
        generate_edge_case_texts(2000, seed=1),
        ["a"],
        generate_edge_case_texts(2000, seed=2),
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(tokenizer, text) for text in texts
        ]


def test_enumerates_all_patterns_that_fill_capacity():
    assert enumerate_full_patterns(np.array([1, 2, 3, 5]), 6).tolist() == [
        [2, 2, 2],
        [3, 2, 1],
        [3, 3, 0],
        [5, 1, 0],
    ]


def test_fitted_counts_are_a_least_squares_optimum():
    histogram = np.array([0, *np.random.default_rng(0).integers(0, 60, 23), 0], float)
    patterns = enumerate_full_patterns(np.arange(1, 24), 24)
    counts = fit_counts(patterns, histogram)
    residual = histogram.copy()
    for pattern, count in counts.items():
        np.subtract.at(residual, list(pattern), count)
    assert min(counts.values()) > 0 and residual[patterns].sum(axis=1).max() < 0.1
    assert max(abs(residual[list(pattern)].sum()) for pattern in counts) < 0.2


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(count for _, count in pack_residuals(histogram, 100)) == 1100
    assert sum(count for _, count in plan_sequences(histogram, 100)) < 1000


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_assigns_each_chunk_once_within_capacity(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 64, 300])
    histogram = {
        rng.randint(1, capacity): rng.choice([1, 3, 500, 10**11])
        for _ in range(rng.randint(0, 80))
    }
    assigned_counts = Counter()
    for pattern, count in plan_sequences(histogram, capacity):
        assert count > 0 and sum(pattern) <= capacity
        assigned_counts.update(
            {
                length: occurrences * count
                for length, occurrences in Counter(pattern).items()
            }
        )
    assert assigned_counts == histogram


def test_chunking_and_packing_are_lossless_on_edge_cases(spark):
    capacity = 64
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = [*reference_token_ids(tokenizer, text), 2]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    pack_token_ids(ids[start:end]),
                )
            )
    chunks_df = chunk_documents(
        documents(spark, make_edge_case_rows()),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        capacity,
        end_id=2,
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), capacity)
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert {row["rank"] for row in rows} == {"clash"}

    sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(sequences[row.sequence_id]) // 4
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) <= 4 * capacity
    assert len(sequences) <= sum(row.length for row in rows) / capacity + 5
    assert (
        dict(collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
        == sequences
    )


def test_packing_handles_skewed_chunk_lengths(spark):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 6L, 2L) AS length"
    )
    sequence_stats_df = (
        pack_pieces(chunks_df, 10)
        .groupBy("sequence_id")
        .agg({"length": "sum", "offset": "max"})
    )
    assert collect_rows(
        sequence_stats_df.groupBy("sum(length)", "max(offset)").count()
    ) == [(10, 8, 3000)]


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, 5)], "doc_id bigint, piece int, length bigint"
            ),
            4,
        )


def encode_token_ids(ids: np.ndarray) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    write_codes(sink, pa.array([7]), ids, np.array([0, len(ids)]))
    return sink.getvalue()


@pytest.mark.parametrize("size", [1, 3, 512, 513, 5000])
@pytest.mark.parametrize("bits", [0, 1, 9, 16, 32])
def test_code_reader_supports_random_access(size, bits):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 1 << bits, size) >> rng.integers(0, bits + 1, size)).astype(
        "<u4"
    )
    reader = CodeReader(pa.BufferReader(encode_token_ids(ids)))
    assert reader.tokens(0, size).tolist() == ids.tolist()
    assert (
        reader.tokens(size // 3, size // 2).tolist()
        == ids[size // 3 : size // 2].tolist()
    )
    assert [reader.token(position) for position in range(size - 1, -1, -7)] == ids[
        ::-7
    ].tolist()
    with pytest.raises(IndexError):
        reader.token(size)


def test_small_ids_compress_and_point_lookups_read_few_bytes():
    ids = np.where(np.arange(100_000) % 100, 3, 50_000).astype("<u4")
    assert find_optimal_widths(ids) == (2, 14) and encode_token_ids(ids).size < 45_000

    class ByteCountingReader(pa.BufferReader):
        bytes_read = 0

        def read_at(self, count, offset):
            self.bytes_read += count
            return super().read_at(count, offset)

    reader = CodeReader(ByteCountingReader(encode_token_ids(ids)))
    assert reader.token(77_700) == 50_000 and reader.source.bytes_read < 150
    with pytest.raises(ValueError, match="not as long"):
        CodeReader(pa.BufferReader(encode_token_ids(ids)[:-1]))


def test_token_store_round_trip(spark, tmp_path):
    tokenizer, expected, token_stream = load_reference_tokenizer(BYTE_TOKENIZER), [], []
    for doc_id, text in sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    ):
        ids = [*reference_token_ids(tokenizer, text), 2]
        expected.append((doc_id, len(token_stream), len(ids), pack_token_ids(ids)))
        token_stream += ids
    write_args = (
        documents(spark, make_edge_case_rows()),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(*write_args, shard_tokens=300)
    # Simulate an orphaned file left by a failed task attempt.
    (tmp_path / "shards" / "0000000-00000-lost.dac").write_bytes(b"half written")
    assert read_manifest(spark, str(tmp_path)).count() > 8
    assert_same_rows(read_token_store(spark, str(tmp_path)), expected)
    valid_positions = [0, 1, 299, 300, 4321, len(token_stream) - 1]
    positions_df = create_local_df(
        spark,
        [
            (position,)
            for position in [*valid_positions, 0, None, -1, len(token_stream)]
        ],
        "position bigint",
    )
    assert_same_rows(
        read_tokens_at(positions_df, str(tmp_path)),
        [(position, token_stream[position]) for position in valid_positions],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*write_args)


def test_stored_token_checksums_match_reference_on_sample_data(spark):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(
        read_table_rows(get_data_dir("sf0.001"), "documents")
    ):
        ids = [*reference_token_ids(tokenizer, text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(stored_tokens(spark, get_data_dir("sf0.001")), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 25])
def test_word_table_encoding_and_decoding_match_reference(spark, broadcast_bytes):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_edge_case_texts(1500, seed=3), 1000),
    ]
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text)
        expected.append(
            (
                doc_id,
                pack_token_ids(ids),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
        )
    with settings(spark, SMALL_BATCH_CONFIG if broadcast_bytes == 20_000 else {}):
        encoded_df = encode_documents(documents(spark, rows), path, broadcast_bytes)
        assert_same_rows(decode_documents(encoded_df, path), expected)


def test_word_table_has_one_row_per_distinct_word(spark):
    words_df = build_word_table(
        documents(spark, [(1, "a b, a"), (2, "b\na.")]),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    assert dict(collect_rows(words_df.select("word", "count"))) == {
        "a": 3,
        "b": 2,
        ",": 1,
        ".": 1,
    }


def test_decoding_skips_null_and_out_of_vocabulary_ids(spark):
    ids_df = create_local_df(
        spark, [(None,), ([],), ([None, 320, 99_999, 49_407],)], "ids array<int>"
    )
    decoded_df = decode_documents(
        with_conflicting_columns(ids_df), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    assert_same_rows(
        decoded_df.select("key", "text"),
        [("clash", ""), ("clash", ""), ("clash", "a</w> <|endoftext|>")],
    )


def test_ignores_truncation_and_padding_in_tokenizer_config(spark, tmp_path):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = reference_token_ids(tokenizer, "unquestionableness")
    tokenizer.enable_truncation(1)
    tokenizer.enable_padding(length=9)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert (
        encode_documents(documents(spark, [(1, "unquestionableness")]), path)
        .first()
        .ids
        == expected
    )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="each word by itself"):
        encode_documents(documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER))


def test_empty_input_returns_no_tokens(spark, tmp_path: Path):
    empty_df = documents(spark, [])
    byte_tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    word_tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert not pack_pieces(
        chunk_documents(empty_df, byte_tokenizer_path, 8, 2), 8
    ).collect()
    assert not decode_documents(
        encode_documents(empty_df, word_tokenizer_path), word_tokenizer_path
    ).collect()
    write_token_store(empty_df, str(tmp_path), byte_tokenizer_path, 2)
    assert not read_token_store(spark, str(tmp_path)).collect()
