"""Tests for the number of rows that jobs read, shuffle and write. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from searchlake.analytics.demand import overlap_between_markets, volume_cube
from searchlake.operators import joins
from searchlake.operators.bundles import bundle_columns, unbundle_columns
from searchlake.report.build import build_report
from searchlake.report.export import export_report
from searchlake.report.stored import StoredReport
from searchlake.sources.tables import COUNTRY_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from searchlake.streaming.intake import StreamDeduplicator
from searchlake.streaming.reports import ReportUpdater
from searchlake.translation.glossary import estimate_word_probabilities
from searchlake.workspace import materialize, create_local_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    snapshot_files,
    traffic,
)

NUM_ROWS = 20_000
NUM_ANSWERS = 500


@pytest.fixture(autouse=True)
def few_broadcasts(spark):
    """Lower the broadcast threshold so that countries can be broadcast but translations cannot."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


@pytest.fixture(scope="module")
def records(spark):
    day_expr = "string(date_add('2024-01-01', int(id % 21)))"
    query_expr = "concat('q', sha1(string(id % 5000)))"
    columns = [
        day_expr,
        "'Spain'",
        "'app-ios'",
        "'MAN'",
        "'en'",
        query_expr,
        "id",
        "1L",
        f"cast({day_expr} AS timestamp_ntz)",
    ]
    return materialize(
        spark.range(NUM_ROWS).selectExpr(*columns).toDF(*RECORD_COLUMNS, "received_at")
    )


@pytest.fixture(scope="module")
def lookups(spark):
    log_df = spark.range(NUM_ANSWERS).selectExpr(
        "'en'", "'es'", "concat('q', sha1(string(id)))", "md5(string(id))"
    )
    translations = materialize(
        log_df.toDF("source_lang", "target_lang", "text", "translated")
    )
    return create_local_df(spark, [("Spain", "ES")], COUNTRY_SCHEMA), translations


@pytest.fixture(scope="module")
def report(spark, records, lookups):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        return materialize(build_report(records, *lookups))


def test_bundle_round_trip_preserves_nulls_reserved_characters_and_invalid_bytes(spark):
    values = [
        None,
        b"",
        b"\x1b",
        b"\x1f",
        b"\x1bs",
        b"\x1be\x1f\x1f",
        b"\xf0",
        b"a\xff",
        "ñ".encode(),
    ]
    rows = [(first, second) for first in values for second in values]
    strings_df = create_local_df(spark, rows, "a binary, b binary").selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    round_trip_df = unbundle_columns(
        bundle_columns(strings_df, ["a", "b"]).distinct(), ["a", "b"]
    )
    assert_same_rows(round_trip_df.selectExpr("binary(a)", "binary(b)"), rows)


@pytest.mark.parametrize("group", ["id % 10000", "if(id % 2 = 0, 0, id)"])
def test_max_per_group_with_large_lookup_handles_skewed_keys_and_groups(spark, group):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 50, 1)) AS key", f"string({group}) AS g", "id"
    )
    lookup = spark.range(5, 5000).selectExpr("id AS key", "md5(string(id)) AS answer")
    expected = (
        df.groupBy("key", "g").agg(F.max("id").alias("id")).join(lookup, "key", "left")
    )
    assert_same_rows(
        joins.max_per_group_with_lookup(df, ["id"], lookup, ["key"], ["g"])[
            expected.columns
        ],
        expected,
    )


def test_max_per_group_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", NUM_ROWS // 30)
    lookup = spark.range(5000).selectExpr("id AS key", "-id AS answer")
    joined = joins.max_per_group_with_lookup(
        spark.range(NUM_ROWS).selectExpr("id % 5000 AS key", "id"),
        ["id"],
        lookup,
        ["key"],
    )
    assert joined.rdd.getNumPartitions() > 20
    assert_same_rows(
        joined, [(key, NUM_ROWS - 5000 + key, -key) for key in range(5000)]
    )


def test_large_translation_log_does_not_add_second_shuffle(
    spark, records, lookups, report
):
    with traffic(spark) as metrics:
        assert_same_rows(build_report(records, *lookups), report)
    assert metrics["shuffled"] < 1.3 * NUM_ROWS


def test_retranslate_shuffles_only_candidate_rows(
    spark, tmp_path, records, lookups, report
):
    stored_report = StoredReport(spark, str(tmp_path))
    stored_report.replace(build_report(records, lookups[0]))
    with traffic(spark) as metrics:
        assert stored_report.retranslate(lookups[1]).count() == 4 * NUM_ANSWERS
    assert metrics["shuffled"] < 0.7 * NUM_ROWS
    assert_same_rows(stored_report.read(), report)


def test_retranslating_deltas_is_exact_with_saturated_bitmap(
    spark, tmp_path, records, lookups, report, monkeypatch
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    stored_report = StoredReport(spark, str(tmp_path))
    stored_report.merge(build_report(records, lookups[0]))
    assert stored_report.retranslate(lookups[1]).count() == 4 * NUM_ANSWERS
    assert_same_rows(stored_report.read(), report)


def test_group_aggregates_are_correct_for_skewed_and_small_groups(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS a", "if(id % 4 = 0, 0, id % 501) AS b", "id"
    )
    groups = {"coarse": ["a"], "fine": ["a", "b"]}
    actual = joins.with_group_aggregates(df, F.sum("id"), groups)
    expected = df
    for name, keys in groups.items():
        expected = expected.join(df.groupBy(*keys).agg(F.sum("id").alias(name)), keys)
    assert_same_rows(actual, expected[actual.columns])


def test_glossary_iteration_shuffles_word_pairs_twice(spark):
    def make_text(prefix: str, seed: int, num_words: int) -> str:
        return " ".join(
            f"{prefix}{seed * (position + 1) % 1999}" for position in range(num_words)
        )

    pairs = {
        ("en", make_text("w", seed, 4), make_text("p", seed, 4)) for seed in range(1000)
    }
    pairs.add(("en", make_text("w", 1, 40), make_text("p", 3, 40)))
    pairs_df = create_local_df(
        spark, pairs, "source_lang string, text string, translated string"
    )
    with traffic(spark) as metrics:
        assert_same_rows(
            estimate_word_probabilities(pairs_df, 5),
            brute_force.word_probabilities(pairs, 5),
        )
    assert metrics["shuffled"] < 12 * (1000 * 4 * 4 + 40 * 40)


def test_deduplicating_small_batch_does_not_shuffle_existing_partitions(
    spark, tmp_path, records
):
    job = StreamDeduplicator(records, str(tmp_path))
    job.store(records.filter("searchs >= 100"), 0)
    batch = records.filter("searchs < 200")
    with traffic(spark) as metrics:
        job.store(batch.union(batch), 1)
    assert metrics["shuffled"] < 0.1 * NUM_ROWS and metrics["written"] == 100
    assert_same_rows(job.read(), records)


def test_compaction_merges_deltas_and_sizes_files_in_one_shuffle(
    spark, tmp_path, records, lookups, report
):
    stored_report = StoredReport(spark, str(tmp_path))
    file_bytes = 100_000
    stored_report.merge_records(records, *lookups)
    stored_report.merge(report.filter("searchs < 1000"))
    with traffic(spark) as metrics:
        stored_report.compact(file_bytes)
    assert metrics["shuffled"] < 1.1 * NUM_ROWS
    assert_same_rows(
        stored_report.read_as_stored(),
        report.selectExpr("*", "if(searchs < 1000, 2, 1)"),
    )
    files = snapshot_files(tmp_path, "part-*")
    assert all(
        file_bytes / 2 < len(content) < 2 * file_bytes for content in files.values()
    )
    stored_report.compact(file_bytes)
    assert snapshot_files(tmp_path, "part-*") == files


def test_compaction_skips_key_count_for_partitions_that_fit_one_file(
    spark, tmp_path, report
):
    stored_report = StoredReport(spark, str(tmp_path))
    stored_report.merge(report)
    with traffic(spark) as metrics:
        stored_report.compact()
    assert metrics["read"] == 2 * NUM_ROWS
    assert_same_rows(stored_report.read_as_stored(), report.selectExpr("*", "1"))
    assert len(snapshot_files(tmp_path, "part-*")) == 3


def test_compaction_counts_only_oversized_partition_and_sizes_it_by_distinct_keys(
    spark, tmp_path, report
):
    null_date_df = report.filter("searchs < 5000").withColumn(
        "local_date", F.lit(None).cast("string")
    )
    stored_report = StoredReport(spark, str(tmp_path))
    stored_report.merge(report)
    file_bytes = sum(map(len, snapshot_files(tmp_path, "part-*").values())) // 2
    for _ in range(3):
        stored_report.merge(null_date_df)
    assert (
        len(
            stored_report.table.larger_than(
                file_bytes, stored_report.table.partitions()
            )
        )
        == 1
    )
    with traffic(spark) as metrics:
        stored_report.compact(file_bytes)
    assert metrics["read"] == 2 * NUM_ROWS + 3 * 15_000
    assert_same_rows(
        stored_report.read_as_stored(),
        report.selectExpr("*", "1").union(null_date_df.selectExpr("*", "3")),
    )
    files = snapshot_files(tmp_path, "part-*")
    stored_report.compact(file_bytes)
    assert len(files) == 4 and snapshot_files(tmp_path, "part-*") == files


def test_merge_skips_date_scan_when_no_partition_is_finalized(
    spark, tmp_path, records, lookups, report
):
    stored_report = StoredReport(spark, str(tmp_path))
    for _ in range(2):
        with traffic(spark) as metrics:
            stored_report.merge_records(records, *lookups)
        assert metrics["read"] < 2.2 * NUM_ROWS
    assert_same_rows(stored_report.read(), report)


def test_rebuilt_dates_are_written_once(spark, tmp_path, records, lookups, report):
    stored_report = StoredReport(spark, str(tmp_path), per="day")
    stored_report.replace(report.filter("searchs >= 100"))
    with traffic(spark) as metrics:
        stored_report.rebuild_dates(records.filter("searchs < 100"), records, *lookups)
    assert metrics["shuffled"] < 2.3 * NUM_ROWS and metrics["written"] < 1.1 * NUM_ROWS
    assert_same_rows(stored_report.read(), report)


def test_report_micro_batch_is_written_once(spark, tmp_path, records, lookups, report):
    job = ReportUpdater(records, *lookups, str(tmp_path))
    with traffic(spark) as metrics:
        job.store(records, 0)
        assert_same_rows(job.read(), report)
    assert metrics["shuffled"] < 3.3 * NUM_ROWS and metrics["written"] < 1.1 * NUM_ROWS


def test_later_micro_batches_do_not_reaggregate_or_copy_translation_log(
    spark, tmp_path, records, lookups, report
):
    countries, translations = lookups
    duplicated_translations = materialize(
        translations.crossJoin(spark.range(NUM_ROWS // NUM_ANSWERS)).drop("id")
    )
    job = ReportUpdater(records, countries, duplicated_translations, str(tmp_path))
    job.store(records.filter("searchs < 100"), 0)
    with traffic(spark) as metrics:
        job.store(records, 1)
    assert (
        metrics["read"] == 2 * NUM_ROWS + NUM_ANSWERS and metrics["written"] == NUM_ROWS
    )
    assert_same_rows(job.read(), report)


def test_reading_export_shuffles_only_lines_with_ambiguous_dates(
    spark, tmp_path, report
):
    malformed_dates = create_local_df(
        spark, zip([None, "", "a b", "a\nb", "a,b", 'a"b', "a\rb"]), "local_date string"
    )
    df = report.unionByName(
        report.filter("searchs = 0").drop("local_date").crossJoin(malformed_dates)
    )
    exported = export_report(df, str(tmp_path), 100_000)
    with traffic(spark) as metrics:
        lines = collect_rows(exported)
    assert metrics["shuffled"] < 100
    assert_same_rows(
        [(day, int(line.split(",")[-2])) for day, line, _ in lines],
        df.select("local_date", "searchs"),
    )


def test_merge_on_read_shuffles_only_rows_that_may_match_a_delta(
    spark, tmp_path, report
):
    stored_report = StoredReport(spark, str(tmp_path))
    stored_report.replace(report.filter("searchs >= 100"))
    updated_df = report.withColumn(
        "sessions", F.expr("if(searchs < 200, 5L, sessions)")
    )
    stored_report.merge(updated_df.filter("searchs < 300"))
    action_expr = "CASE WHEN searchs < 100 THEN 'inserted' WHEN searchs < 200 THEN 'updated' ELSE 'unchanged' END"
    with traffic(spark) as metrics:
        assert_same_rows(
            stored_report.read_with_actions(), updated_df.selectExpr("*", action_expr)
        )
    assert metrics["shuffled"] < 0.1 * NUM_ROWS


def test_market_overlap_bundles_once_and_filters_before_shuffle(
    records, lookups, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "searchlake.analytics.demand.materialize", capture_plan_and_materialize
    )
    report = build_report(records, *lookups)
    assert overlap_between_markets(report).isEmpty()
    assert (
        plans[0].count("Contains(country_iso")
        == get_physical_plan(report).count("Contains(country_iso")
        > 0
    )
    assert "atleastnnonnulls" in plans[0].split("REPARTITION_BY_COL")[1]


def test_market_overlap_ignores_duplicates_null_keys_and_null_or_zero_totals(
    spark, lookups
):
    countries = create_local_df(
        spark, [("Spain", "ES"), ("France", "FR"), ("Nowhere", None)], COUNTRY_SCHEMA
    )
    searches_by_country = {
        "Spain": [("a", 3), ("b", 2), ("b", -1), ("c", None), ("d", 0), (None, 9)],
        "France": [("a", 1), ("b", 4), ("c", 2), ("d", 1), (None, 9)],
        "Nowhere": [("a", 2**62), ("a", 2**62), ("b", 1)],
        None: [("a", 5)],
    }
    rows = [
        (f"day {day}", country, None, None, "en", query, search_count, 1)
        for country, counts in searches_by_country.items()
        for day, (query, search_count) in enumerate(counts)
    ]
    for input_rows, expected in [
        (rows * 2, [("ES", "FR", 2, 1 / 8 + 1 / 4)]),
        ([], []),
    ]:
        report = build_report(
            create_local_df(spark, input_rows, RECORD_SCHEMA), countries, lookups[1]
        )
        assert_same_rows(overlap_between_markets(report), expected)


def test_cube_counts_distinct_queries_without_expanding_rows_per_grouping_set(
    spark, report
):
    cardinalities = {"country_iso": 3, "device": 2, "universo": 4}
    dimension_exprs = {
        name: F.expr(f"string(nullif(pmod(hash(searchs, {n}), {n}), 0))")
        for name, n in cardinalities.items()
    }
    df = report.withColumns(
        {
            **dimension_exprs,
            "search_query": F.expr("if(searchs < 50, NULL, search_query)"),
        }
    )
    with traffic(spark) as metrics:
        cube = collect_rows(volume_cube(df))
    assert metrics["shuffled"] < 2.2 * NUM_ROWS
    aggregates = [
        F.count("*"),
        F.sum("searchs"),
        F.sum("sessions"),
        F.count_distinct("search_query"),
    ]
    expected = collect_rows(
        df.cube(*cardinalities, "query_type").agg(*aggregates, F.grouping_id())
    )
    assert_same_rows(cube, [(row[-1], *row[:-1]) for row in expected])
