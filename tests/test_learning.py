"""Check the models' exact columns against SQL or brute force, and their predictions against held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlake.functions.search import SUPPORTED_LANGUAGES
from searchlake.learning import queries
from searchlake.learning.classifier import classify_queries, word_features
from searchlake.learning.forecast import forecast_searches
from searchlake.learning.seasons import cluster_seasons
from searchlake.report.queries import untranslated_report
from searchlake.sources.catalog import scratch_table
from searchlake.statements import build_statement
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    run_sql,
    read_table_rows,
)

FIRST_FORECAST_DAY = date(2024, 6, 17)
LABELS = {
    queries.learn_query_language: "lower(nullif(regexp_extract(language, '^ *([A-Za-z]{2}) *(_|$)', 1), ''))",
    queries.learn_query_section: "section",
}


@pytest.mark.parametrize("job", LABELS)
def test_labels_and_train_test_split(spark, tables, job):
    labels_sql = f"""
        SELECT search_query, first(seen ORDER BY seen IS NULL, n DESC, seen) AS label,
               CASE WHEN label IS NULL THEN 'unlabelled' WHEN min(since) >= '2024-06-01' THEN 'test' ELSE 'train' END
        FROM (SELECT search_query, {LABELS[job]} AS seen, count(*) AS n, min(received_at) AS since
              FROM search_records WHERE NOT regexp_matches(search_query, '[0-9]') GROUP BY ALL)
        GROUP BY search_query"""
    actual = collect_rows(job(spark, tables))
    assert_same_rows([row[:3] for row in actual], run_sql(labels_sql, tables)[1])
    assert {row[3] for row in actual} <= {
        label for _, label, subset, _ in actual if subset == "train"
    }


@pytest.mark.parametrize(
    ("job", "scale", "error_share"),
    [
        (queries.learn_query_language, "sf0.001", 1 / 3),
        (queries.learn_query_section, "sf0.01", 1),
        (queries.learn_query_section, "sf0.1", 0.8),
    ],
)
def test_classifiers_beat_majority_class_baseline(spark, job, scale, error_share):
    predictions = job(spark, get_data_dir(scale)).collect()
    [(majority_label, _)] = Counter(
        row.label for row in predictions if row.subset == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.subset == "test"]
    assert sum(row.predicted != row.label for row in test_rows) < error_share * sum(
        majority_label != row.label for row in test_rows
    )


def test_classifier_does_not_train_on_test_rows(spark):
    schema = "search_query string, label string, subset string"
    rows = [
        ("red sock", "A", "train"),
        ("blue sock", "A", "train"),
        ("big pan", "B", "train"),
        ("pan", "C", "test"),
        ("", "C", "test"),
    ]
    predictions_df = classify_queries(
        spark.createDataFrame(rows, schema), word_features
    )
    assert_same_rows(
        predictions_df, [(*row, label) for row, label in zip(rows, "AABBA")]
    )
    assert_same_rows(
        classify_queries(spark.createDataFrame(rows[3:], schema), word_features),
        [(*row, None) for row in rows[3:]],
    )


def test_classifier_supports_many_labels(spark):
    rows = [(f"word{i} shared", f"label {i}", "train") for i in range(100)]
    predictions_df = classify_queries(
        spark.createDataFrame(rows, ["search_query", "label", "subset"]), word_features
    )
    assert_same_rows(predictions_df, [(*row, row[1]) for row in rows])


def overlap(a: str, b: str) -> float:
    words_a = set(brute_force.split_words(a))
    words_b = set(brute_force.split_words(b))
    return len(words_a & words_b) / len(words_a | words_b) if words_a | words_b else 1.0


def test_translator_is_evaluated_on_temporal_holdout(spark, tables):
    calls = defaultdict(list)
    for source, target, text, translated, ts in read_table_rows(tables, "translations"):
        if target == "es" and None not in (source, text, translated):
            calls[source, text].append((translated, ts))
    expected = [
        (*key, max(translation for translation, _ in translations))
        for key, translations in calls.items()
        if min((ts for _, ts in translations if ts), default=datetime.min)
        >= datetime(2024, 6, 1)
    ]
    predictions = queries.learn_query_translation(spark, tables).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(
        math.isclose(row.overlap, overlap(row.expected, row.predicted))
        for row in predictions
    )


@pytest.mark.parametrize(("scale", "gain"), [("sf0.01", 0.05), ("sf0.1", 0.3)])
def test_translator_beats_copy_baseline(spark, scale, gain):
    predictions = queries.learn_query_translation(spark, get_data_dir(scale)).collect()
    assert (
        np.mean([row.overlap - overlap(row.expected, row.text) for row in predictions])
        >= gain
    )


def test_glossary_translations_match_word_by_word_reference(spark, tables):
    pairs = brute_force.get_spanish_pairs(read_table_rows(tables, "translations"))
    known_translations = {pair[:2]: pair[2] for pair in sorted(pairs)}
    candidates = defaultdict(dict)
    for language, word, spanish, probability in brute_force.word_probabilities(
        pairs, 5
    ):
        candidates[language, word][spanish] = probability
    glossary = {
        key: max(w for w, p in probs.items() if p >= max(probs.values()) - 1e-9)
        for key, probs in candidates.items()
    }

    def translate_query(language: str, query: str) -> tuple:
        words = brute_force.split_words(query)
        n_unknown = sum((language, word) not in glossary for word in words)
        if (language, query) in known_translations:
            return "known", known_translations[language, query], n_unknown
        if n_unknown < len(words):
            return (
                "guessed",
                " ".join(glossary.get((language, word), word) for word in words),
                n_unknown,
            )
        return "untranslated", query, n_unknown

    report = run_sql(build_statement("search_report"), tables)[1]
    texts = {
        (row[6], row[8])
        for row in report
        if row[6] in SUPPORTED_LANGUAGES and row[7] == "TEXT"
    }
    texts = {key: translate_query(*key) for key in texts if key[1] is not None}
    table = scratch_table(spark, "report")
    assert_same_rows(
        queries.translate_by_glossary(spark, tables, table),
        [(*key, *texts[key]) for key in texts],
    )
    results = [texts.get((row[6], row[8]), ("untranslated", row[8])) for row in report]
    assert_same_rows(
        spark.table(table),
        [
            (*row[:9], result[1], *row[10:], result[0])
            for row, result in zip(report, results)
        ],
    )


def test_history_older_than_six_months_affects_forecast(spark):
    def compute_forecast_total(old_searches: int) -> float:
        date_expr = f"string(date_sub('{FIRST_FORECAST_DAY}', int(id))) AS local_date"
        searches_expr = f"IF(id > 170, {old_searches}, 100 + id) AS searchs"
        report_df = spark.range(1, 400).selectExpr(
            date_expr, "'ES' AS country_iso", searches_expr
        )
        return (
            forecast_searches(report_df, FIRST_FORECAST_DAY, 14)
            .agg(F.sum("forecast"))
            .first()[0]
        )

    assert compute_forecast_total(old_searches=1000) > 1.05 * compute_forecast_total(
        old_searches=1
    )


def test_forecast_rows(spark, tables):
    daily = {
        row[:2]: row[2] for row in run_sql(build_statement("daily_searches"), tables)[1]
    }
    expected = []
    for country in {country for country, day in daily if day < FIRST_FORECAST_DAY}:
        for step in range(14):
            day, last_week = FIRST_FORECAST_DAY + timedelta(
                step
            ), FIRST_FORECAST_DAY + timedelta(step % 7 - 7)
            expected.append(
                (
                    country,
                    day,
                    daily.get((country, day), 0),
                    daily.get((country, last_week), 0),
                )
            )
    actual = collect_rows(queries.forecast_daily_searches(spark, tables))
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row[4] < math.inf for row in actual)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, scale):
    forecast_df = queries.forecast_daily_searches(spark, get_data_dir(scale))
    errors = forecast_df.agg(
        *[
            F.sum(F.abs(F.col(column) - F.col("actual")))
            for column in ("forecast", "naive")
        ]
    ).first()
    assert errors[0] < errors[1]
    history_df = untranslated_report(spark, get_data_dir(scale)).filter(
        F.col("local_date") < str(FIRST_FORECAST_DAY)
    )
    assert_same_rows(
        forecast_searches(history_df, FIRST_FORECAST_DAY, 14).drop("actual"),
        forecast_df.drop("actual"),
    )


def assert_season_clusters(spark, data_dir: str) -> None:
    months_sql = f"""
        SELECT search_query_translated, list(month(search_day) - 1) FROM ({build_statement("described_report")})
        WHERE query_type = 'TEXT' AND search_query IS NOT NULL AND search_day IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 5 ORDER BY avg(month(search_day)), 1"""
    months_by_query = dict(run_sql(months_sql, data_dir)[1])
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.cluster_query_seasons(spark, data_dir))
    }
    assert {query: row[0] for query, row in actual.items()} == {
        query: len(months) for query, months in months_by_query.items()
    }
    if not months_by_query:
        return
    profiles = np.array(
        [
            np.bincount(months, minlength=12) / len(months)
            for months in months_by_query.values()
        ]
    )

    def compute_squared_distances(
        clusters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        centroid_distances = {
            cluster_id: (
                (profiles - profiles[clusters == cluster_id].mean(axis=0)) ** 2
            ).sum(axis=1)
            for cluster_id in set(clusters)
        }
        return np.array(
            [centroid_distances[cluster_id][i] for i, cluster_id in enumerate(clusters)]
        ), np.min(list(centroid_distances.values()), axis=0)

    assigned_dist, nearest_dist = compute_squared_distances(
        np.array([actual[query][1] for query in months_by_query])
    )
    assert {row[1] for row in actual.values()} <= {0, 1, 2, 3}
    assert np.allclose(assigned_dist, [actual[query][2] for query in months_by_query])
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (
        assigned_dist.sum()
        < compute_squared_distances(
            np.arange(len(months_by_query)) * 4 // len(months_by_query)
        )[0].sum()
    )


def test_season_clusters_converge_and_beat_mean_month_baseline(spark, tables):
    assert_season_clusters(spark, tables)


def test_season_clusters_on_larger_dataset(spark):
    assert_season_clusters(spark, get_data_dir("sf0.1"))


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_seasons(
            untranslated_report(spark, get_data_dir("sf0.01")), 4, max_iterations=1
        )
