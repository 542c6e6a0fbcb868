import random
import re
from collections import Counter, defaultdict

import pytest

from searchlake.sources.tables import SCHEMAS, read_table
from searchlake.translation import queries
from searchlake.translation.cache import TranslationCache
from searchlake.translation.glossary import learn_glossary, translate_by_word
from searchlake.translation.model import (
    BatchModel,
    translate_with_model,
    make_concurrent_model,
    tagging_model,
)
from searchlake.translation.pivots import find_shortest_paths
from searchlake.translation.planning import sample_per_language
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_data_dir,
    fail_once,
    make_spy_model,
    collect_rows,
    read_table_rows,
    write_tables,
)

QUERY_SCHEMA = "language string, search_query string"


def test_lookup_supports_custom_target_and_source_languages(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        search_records=[
            (None, None, None, None, "tr_TR", "elbise"),
            (None, None, None, None, "en_GB", "dress"),
        ],
        translations=[
            ("tr", "fr", "elbise", "robe"),
            ("tr", "es", "elbise", "vestido"),
            ("en", "fr", "dress", "robe"),
        ],
    )
    expected = [
        ("tr", "elbise", "fr", "hit", "robe"),
        ("en", "dress", "fr", "unsupported", "dress"),
    ]
    assert_same_rows(
        queries.translate_lookup(spark, folder, targets=["fr", "fr"], languages=["tr"]),
        expected,
    )


def test_batch_and_concurrent_models(spark):
    rows = [(language, f"text {i}") for language in ("en", "fr") for i in range(100)]
    texts = spark.createDataFrame(rows, QUERY_SCHEMA)
    assert_same_rows(
        translate_with_model(texts, make_concurrent_model(tagging_model, 4)),
        [(*row, f"[{row[0]}>es] {row[1]}") for row in rows],
    )

    def load_model():
        return lambda batch, source, target: [
            f"{source} {len(batch)}" if source == "en" else None for _ in batch
        ]

    translated_rows = collect_rows(
        translate_with_model(texts, BatchModel(load_model, batch_size=2))
    )
    assert len(translated_rows) == 100 and {
        translation for *_, translation in translated_rows
    } == {"en 1", "en 2"}


def test_cache_never_translates_same_text_twice(spark, tmp_path, monkeypatch):
    model, get_calls = make_spy_model(tmp_path / "calls")
    query_rows = [("en", f"text {i:02d}") for i in range(30)]
    texts = spark.createDataFrame(query_rows, QUERY_SCHEMA)
    cache = TranslationCache(spark, str(tmp_path / "cache"))
    cache.seed(
        spark.createDataFrame(
            [("en", "es", "text 00", "known", None)], SCHEMAS["translations"]
        )
    )
    fail_once(monkeypatch, TranslationCache, "_add", on_call=2)
    with pytest.raises(InterruptedError):
        cache.fill(texts, model, texts_per_commit=10)
    assert 0 < len(get_calls()) < 29
    cache.fill(texts, model, texts_per_commit=10)
    entries = collect_rows(cache.read())

    cache.seed(
        spark.createDataFrame(
            [("en", "es", text, "later", None) for _, text in query_rows],
            SCHEMAS["translations"],
        )
    )
    assert cache.fill(texts, model) == 0 and get_calls() == query_rows[1:]
    assert_same_rows(cache.read(), entries)
    assert len(entries) == 30 and ("en", "text 00", "known", "table") in entries


def test_sampling_is_uniform_and_deterministic(spark):
    translations = read_table(spark, get_data_dir("sf0.01"), "translations")
    populations = defaultdict(list)
    for translation in sorted(
        brute_force.get_spanish_pairs(
            read_table_rows(get_data_dir("sf0.01"), "translations")
        )
    ):
        populations[translation[0]].append(translation)
    sample = collect_rows(
        queries.translation_review_sample(spark, get_data_dir("sf0.01"))
    )
    for language, population in populations.items():
        sampled_rows = [row for row in sample if row[0] == language]
        indices = {population.index(row[:3]) for row in sampled_rows}
        assert len(indices) == len(sampled_rows) == min(50, len(population)) and {
            row[3] for row in sampled_rows
        } == {len(population)}
        assert len(population) < 100 or 0.3 < sum(indices) / 50 / len(population) < 0.7
    assert_same_rows(
        sample_per_language(
            translations.union(translations).repartition(5), 50, seed=0
        ),
        sample,
    )
    assert set(collect_rows(sample_per_language(translations, 50, seed=1))) != set(
        sample
    )


def count_spellings(data_dir: str, normalize) -> Counter:
    records = [
        row
        for row in read_table_rows(data_dir, "search_records")
        if None not in row[4:6]
    ]
    entries = [
        (row[4].split("_")[0].strip(" ").lower(), normalize(row[5])) for row in records
    ]
    return Counter(
        entry
        for entry in entries
        if len(entry[1]) >= 5 and not re.search("[0-9]", entry[1])
    )


def test_spelling_corrections_match_brute_force(spark, tables):
    counts = count_spellings(tables, str)
    corrections = defaultdict(list)
    for pair in brute_force.find_typo_pairs(set(counts)):
        less_frequent, more_frequent = sorted(pair, key=counts.get)
        if counts[more_frequent] > counts[less_frequent]:
            corrections[less_frequent].append(
                (-counts[more_frequent], more_frequent[1])
            )
    expected = [
        (*entry, counts[entry], min(candidates)[1], -min(candidates)[0])
        for entry, candidates in corrections.items()
    ]
    assert_same_rows(queries.spelling_corrections(spark, tables), expected)


def test_variant_groups_match_brute_force(spark, tables):
    variants = set(count_spellings(tables, lambda query: query.strip(" ").lower()))
    groups = brute_force.find_connected_components(
        variants, brute_force.find_typo_pairs(variants)
    )
    expected = [(*entry, min(group)[1], len(group)) for entry, group in groups.items()]
    assert_same_rows(queries.query_variant_groups(spark, tables), expected)


def test_pivot_paths_match_brute_force(spark, tables):
    expected = brute_force.find_routes_to_spanish(
        read_table_rows(tables, "translations")
    )
    assert_same_rows(queries.translation_pivot_paths(spark, tables), expected)


def test_pivot_paths_handle_long_chains_and_cycles(spark):
    chain_edges = [("en", "en", f"step {i + 1}", f"step {i}", None) for i in range(600)]
    terminal_edges = [
        ("en", "es", "step 0", "a", None),
        ("en", "es", "step 0", "b", None),
        ("es", "es", "b", "z", None),
    ]
    cycle_edges = [
        ("fr", "de", "x", "y", None),
        ("de", "fr", "y", "x", None),
        ("en", "en", "step 3", "step 9", None),
    ]
    rows = chain_edges + terminal_edges + cycle_edges
    assert_same_rows(
        find_shortest_paths(spark.createDataFrame(rows, SCHEMAS["translations"])),
        brute_force.find_routes_to_spanish(rows),
    )


@pytest.mark.parametrize("seed", range(3))
def test_pivot_paths_in_a_sparse_random_graph(spark, seed):
    rng = random.Random(seed)
    edges = [
        ("en", "en", str(start), str(start + rng.randint(-3, 6)), None)
        for start in rng.choices(range(400), k=800)
    ]
    rows = edges + [
        ("en", "es", str(rng.randrange(400)), rng.choice("abc"), None)
        for _ in range(25)
    ]
    assert_same_rows(
        find_shortest_paths(spark.createDataFrame(rows, SCHEMAS["translations"])),
        brute_force.find_routes_to_spanish(rows),
    )


def test_word_translation_table_matches_brute_force(spark, tables):
    expected = brute_force.word_probabilities(
        brute_force.get_spanish_pairs(read_table_rows(tables, "translations")), 5
    )
    assert_same_rows(queries.word_translation_table(spark, tables), expected)


def test_glossary_translates_unseen_phrases_and_preserves_unknown_words(spark):
    training_pairs = {
        "red dress": "vestido rojo",
        "blue dress": "vestido azul",
        "Red coat": "abrigo rojo",
    }
    pairs_df = spark.createDataFrame(
        [("en", *pair) for pair in training_pairs.items()],
        "source_lang string, text string, translated string",
    )
    expected = [
        ("en", "BLUE  coat Acme", "azul abrigo Acme"),
        ("fr", "red", "red"),
        ("en", " ", " "),
    ]
    texts = spark.createDataFrame(
        [row[:2] for row in expected], "source_lang string, text string"
    )
    assert_same_rows(translate_by_word(texts, learn_glossary(pairs_df)), expected)
