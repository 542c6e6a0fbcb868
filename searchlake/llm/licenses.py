"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using built-in functions and no shuffle.

Legal sentences are normalised and mapped to identifiers. Ordered rules then map consecutive identifiers to licences.
An unrecognised legal sentence interrupts a match, so a licence with an added clause is not mistaken for the original.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.license_rules import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
)
from searchlake.llm.tables import sanitize_text

UNKNOWN = "UNKNOWN"
# Keywords up to this length are abbreviations, not stems: only a version suffix may follow, as in "gplv3".
ABBREVIATION_LETTERS = 4
# A single line break does not end a sentence, because licence headers are wrapped. Neither does the dot in "v. 2.0".
SENTENCE_END = (
    r"""[.!?](?<!\bv\.)["')]*\s+|\n[ \t\r*#/;-]*(?:\n|(?=licen[cs]e:|cc[ -]by))"""
)
# (pattern, replacement) pairs, applied in order to a lowercased sentence.
NORMALIZATION_RULES = (
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^a-z0-9.]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))v(?:ersion)? ?(?=\d)|(?<=gpl)(?=\d)", " "),
    (r"creative commons", "cc"),
    (r"\battribution", "by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
    (r" +", " "),
)


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Scan the full text of each (doc_id, text) row and return (doc_id, licenses, category, sentence_ids, n_unknown).

    `licenses` holds SPDX identifiers in order of first appearance. "All rights reserved" counts as a licence only if
    no other is granted. `category` is the most restrictive matching category, `unknown` if there are legal sentences
    but no category matches, or `none` if there are no legal sentences, as in a null or empty text. `sentence_ids` is
    the input to the rules, and `n_unknown` counts its unrecognised sentences. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    text = F.col("text")
    ids = F.col("sentence_ids")
    granted = F.col("granted")
    lowercased = documents.select("doc_id", F.lower(sanitize_text()).alias("text"))
    # A substring prefilter skips regex matching for nearly all texts.
    has_keyword = reduce(
        or_, [text.contains(word) for word in legal_words], F.lit(False)
    )
    stems = [
        re.escape(word) + ("v?(?![a-z])" if len(word) <= ABBREVIATION_LETTERS else "")
        for word in legal_words
    ]
    keyword_pattern = rf"(?<![a-z])(?:{'|'.join(stems)})"
    legal_sentences = F.transform(
        F.filter(
            F.split(text, SENTENCE_END),
            lambda sentence: sentence.rlike(keyword_pattern),
        ),
        _normalize_sentence,
    )
    matched_ids = F.flatten(
        F.transform(
            legal_sentences,
            lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
        )
    )
    empty_array = F.array().cast("array<string>")
    sequences = lowercased.select(
        "doc_id",
        F.when(has_keyword, matched_ids).otherwise(empty_array).alias("sentence_ids"),
    )
    matched = sequences.withColumn(
        "granted",
        F.when(F.size(ids) > 0, _apply_rules(ids, rules)).otherwise(empty_array),
    )
    only_reserved = (F.size(granted) == 0) & F.array_contains(ids, "RESERVED")
    with_licenses = matched.withColumn(
        "licenses",
        F.when(only_reserved, F.lit([ALL_RIGHTS_RESERVED])).otherwise(granted),
    )
    license_names = F.array_join("licenses", " ")
    category_matches = [
        F.when(license_names.rlike(rf"(?:^| )(?:{pattern})\b"), name)
        for name, pattern in CATEGORIES.items()
    ]
    category = F.when(F.size(ids) == 0, "none").otherwise(
        F.coalesce(*category_matches, F.lit("unknown"))
    )
    n_unknown = F.size(ids) - F.size(F.array_remove(ids, UNKNOWN))
    return with_licenses.select(
        "doc_id",
        "licenses",
        category.alias("category"),
        ids,
        n_unknown.alias("n_unknown"),
    )


def _normalize_sentence(sentence: Column) -> Column:
    return F.trim(
        reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            NORMALIZATION_RULES,
            sentence,
        )
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return a sentence's identifiers ordered by match position. A multi-clause sentence can match several."""
    candidates = []
    for name, raw_pattern in sentence_patterns.items():
        pattern = rf"\b(?:{raw_pattern})\b"
        identifier = F.lit(name)
        if re.search(r"\((?!\?)", raw_pattern):
            parameter = F.upper(
                F.translate(F.regexp_extract(sentence, pattern, 1), " ", "-")
            )
            identifier = F.rtrim(F.concat(F.lit(f"{name}:"), parameter), F.lit(":"))
        candidates.append(
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
                identifier.alias("name"),
            )
        )
    matched_ids = F.sort_array(
        F.filter(F.array(*candidates), lambda candidate: candidate["at"] > 0)
    )["name"]
    return F.split(F.regexp_replace(F.array_join(matched_ids, " "), "^$", UNKNOWN), " ")


def _apply_rules(ids: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Extract licences by rewriting `<identifier>` sequences to `[licence]`, which later rules cannot match again."""
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    for license_id, sentence_ids in rules:
        pattern = "".join(
            f"<{re.escape(name)}>" for name in sentence_ids.split()
        ).replace(r"\*", "([^>]+)")
        sequence = F.regexp_replace(
            sequence, pattern, f"[{license_id.replace('*', '$1')}]"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"), 1))
