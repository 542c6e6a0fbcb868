"""Quality filters for documents that are too short or too repetitive.

Documents are evaluated independently, so no shuffle is needed. Each batch shares one word-level suffix array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.batches import (
    get_string_buffers,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    slice_by_text_size,
)
from searchlake.llm.suffix_arrays import maximal_repeats, merge_spans
from searchlake.llm.tables import sanitize_text

SYMBOLS = b"#*$%&|<>"
SLICE_BYTES = 256 << 10
METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, longest_repeat bigint, covered_fraction double, "
    "repeated_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, with lengths in words.

    A repeat is a word sequence that occurs at least twice. Every occurrence counts, including the first.
    """

    min_words: int = 50
    short_repeat: int = 3
    max_short_repeat_percent: int = 50
    long_repeat: int = 10
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def evaluate_document_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each (doc_id, text) row. Words are split on ASCII whitespace.

    - `word_chars`, `n_symbols`: number of code points in words, and number of characters from `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in repeats of at least `rules.short_repeat` words.
    - `base_failed`: the document has too few words, or the share of `n_repeat_words` is too high.
    - `repeated_spans`: union of all long repeats, as zero-based, end-exclusive word offsets.
    - `covered_fraction`: fraction of `word_chars` inside those spans.
    - `longest_repeat`: length of the longest repeat in words. Occurrences may overlap.
    - `kept`: the document meets every threshold in `rules`.

    Null or empty text has no words and fails. Every row is evaluated regardless of its id, including duplicates, and
    long texts are not truncated. Empty input produces empty output. Other columns are ignored.
    """
    return documents.select("doc_id", _metrics_column(rules).alias("measures")).select(
        "doc_id", "measures.*"
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, preserving all input columns."""
    return documents.filter(_metrics_column(rules)["kept"])


def _metrics_column(rules: QualityRules) -> Column:
    @F.arrow_udf(METRICS_SCHEMA)
    def measure_repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts[rows], rules)
                for rows in slice_by_text_size(texts, SLICE_BYTES)
            ]
        )

    return measure_repetition(sanitize_text())


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    n_texts = len(texts)
    words, text_indices = _drop_blank_parts(pc.ascii_split_whitespace(texts))
    n_words = np.bincount(text_indices, minlength=n_texts)
    # Give each text its own symbol range and a unique end sentinel so repeats cannot cross text boundaries.
    text_offsets = sizes_to_offsets(n_words + 1)
    text_ends = np.cumsum(n_words)
    symbols = np.insert(
        _dictionary_encode_parts(words, text_indices),
        text_ends,
        -1 - np.arange(n_texts),
    )
    char_offsets = sizes_to_offsets(
        np.insert(pc.utf8_length(words).to_numpy(), text_ends, 0)
    )
    starts, ends = maximal_repeats(symbols)

    def find_repeated_spans(
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        meets_min_length = ends - starts >= min_length
        span_starts, span_ends = merge_spans(
            starts[meets_min_length], ends[meets_min_length]
        )
        return span_starts, span_ends, np.searchsorted(span_starts, text_offsets)

    span_starts, span_ends, span_offsets = find_repeated_spans(rules.short_repeat)
    n_repeat_words = np.diff(sizes_to_offsets(span_ends - span_starts)[span_offsets])
    span_starts, span_ends, span_offsets = find_repeated_spans(rules.long_repeat)
    word_chars = np.diff(char_offsets[text_offsets])
    coverage = np.diff(
        sizes_to_offsets(char_offsets[span_ends] - char_offsets[span_starts])[
            span_offsets
        ]
    ) / np.maximum(word_chars, 1)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [span_starts - base_offsets, span_ends - base_offsets], ["start", "end"]
    )
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[starts] = ends - starts
    longest_repeat = np.maximum.reduceat(repeat_lengths, text_offsets[:-1])
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_short_repeat_percent * n_words
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (coverage <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_longest_repeat),
        "longest_repeat": longest_repeat,
        "covered_fraction": coverage,
        "repeated_spans": to_list_array(spans, span_offsets),
    }
    return pa.record_batch(metrics).to_struct_array()


def _drop_blank_parts(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-blank parts and the index of each part's source text."""
    flattened = parts.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(flattened), 0), pc.ascii_is_space(flattened)
    )
    return (
        flattened.filter(is_non_blank),
        parts.value_parent_indices().filter(is_non_blank).to_numpy(),
    )


def _dictionary_encode_parts(parts: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Encode parts as integers that match only for identical parts of the same text."""
    return text_indices * len(parts) + parts.dictionary_encode().indices.to_numpy()


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(texts)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines, text_indices = _drop_blank_parts(pc.split_pattern(texts, "\n"))
    return np.bincount(
        text_indices[
            ~run_starts(np.sort(_dictionary_encode_parts(lines, text_indices)))
        ],
        minlength=len(texts),
    )
