import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from searchlake.llm.repetition import (
    QualityRules,
    evaluate_document_quality,
    filter_by_quality,
)
from searchlake.llm.suffix_arrays import lcp_array, maximal_repeats, suffix_array
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, get_physical_plan


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def reference_repetition_metrics(text: str | None, rules: QualityRules) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_word_count = len(find_repeated_ngram_positions(words, 3))
    covered_positions = find_repeated_ngram_positions(words, rules.long_repeat)
    longest_repeat = 0
    while find_repeated_ngram_positions(words, longest_repeat + 1):
        longest_repeat += 1
    char_count = sum(map(len, words))
    covered_fraction = sum(len(words[i]) for i in covered_positions) / max(
        char_count, 1
    )
    base_failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    passed = (
        not base_failed
        and covered_fraction <= rules.max_covered_fraction
        and longest_repeat <= rules.max_longest_repeat
    )
    starts, ends = (
        sorted(
            i + (step > 0)
            for i in covered_positions
            if i + step not in covered_positions
        )
        for step in (-1, 1)
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        char_count,
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return (
        *counts,
        base_failed,
        passed,
        longest_repeat,
        covered_fraction,
        list(zip(starts, ends)),
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffix_and_lcp_arrays(values):
    values = [*values, -1]
    expected_order = sorted(range(len(values)), key=lambda start: values[start:])
    expected_lcp = [
        [x == y for x, y in zip(values[a:], values[b:])].index(False)
        for a, b in zip(expected_order, expected_order[1:])
    ]
    assert suffix_array(np.array(values)).tolist() == expected_order
    assert lcp_array(np.array(values), np.array(expected_order)).tolist() == [
        0,
        *expected_lcp,
    ]


def test_single_symbol_run_yields_two_overlapping_repeats():
    starts, ends = maximal_repeats(np.append(np.zeros(100_000, np.int64), -1))
    assert (starts.tolist(), ends.tolist()) == ([0, 1], [99_999, 100_000])


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    rules = QualityRules(long_repeat=5, max_longest_repeat=12)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "é ", "c\n", " \n"], k=rng.randint(0, 90)))
        for _ in range(80)
    ]
    repeated_span_texts = [
        f"{generate_text(size, size)} {generate_text(0, 70)} {generate_text(size, size)}"
        for size in range(1, 30)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(small_vocab_texts + repeated_span_texts, 1000),
    ]
    actual = evaluate_document_quality(documents(spark, rows), rules).collect()
    actual = [(*row[:-1], list(map(tuple, row[-1]))) for row in actual]
    assert_same_rows(
        actual,
        [(doc_id, *reference_repetition_metrics(text, rules)) for doc_id, text in rows],
    )


def test_each_threshold_rejects_independently(spark):
    clean = generate_text(1, 50)
    too_short = generate_text(1, 49)
    high_repeat_coverage = " ".join(
        [generate_text(2, 20), generate_text(3, 60), generate_text(2, 20)]
    )
    long_repeat = " ".join(
        [generate_text(4, 201), generate_text(5, 3000), generate_text(4, 201)]
    )
    docs_df = documents(
        spark,
        list(enumerate([clean, too_short, high_repeat_coverage, long_repeat, clean])),
    )
    actual = sorted(
        evaluate_document_quality(docs_df)
        .select("doc_id", "base_failed", "kept")
        .collect()
    )
    assert actual == [
        (0, False, True),
        (1, True, False),
        (2, False, False),
        (3, False, False),
        (4, False, True),
    ]
    assert_same_rows(filter_by_quality(docs_df), docs_df.filter("doc_id IN (0, 4)"))


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert not evaluate_document_quality(documents(spark, [])).collect()
    assert "Exchange" not in get_physical_plan(
        evaluate_document_quality(
            spark.range(3).selectExpr("id doc_id", "string(id) text")
        )
    )
