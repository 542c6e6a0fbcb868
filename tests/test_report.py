from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from searchlake import cli
from searchlake.report import queries
from searchlake.report.build import REPORT_COLUMNS, build_report, publish_report
from searchlake.report.stored import StoredReport
from searchlake.sources.catalog import scratch_table
from searchlake.sources.partitioned import PartitionedTable
from searchlake.sources.tables import COUNTRY_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from searchlake.statements import build_statement
from searchlake.translation.cache import TranslationCache
from searchlake.workspace import create_local_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_data_dir,
    fail_once,
    get_physical_plan,
    make_spy_model,
    collect_rows,
    run_sql,
    snapshot_files,
)

RECORDS = [
    ("2024-01-01", "Spain", "mobile-ios", "WOMAN", "en_GB", "red dress", 10, 2),
    ("2024-01-01", "España", "mobile-ios-17", "WOMAN", " EN _US", "red dress", 4, 7),
    ("2024-01-01", "Spain", "mobile-ios", "WOMAN", "en_GB", "Red Dress", 1, 1),
    ("2024-01-01", "France", "desktop", "MAN", "fr_FR", "00123", 5, 5),
    ("2024-01-01", "France", "-linux", "MAN", "fr", "chemise", 3, None),
    ("2024-01-01", "Turkey", "mobile-android", "KIDS", "tr_TR", "elbise", 8, 6),
    ("2024-01-09", "Spain", "mobile-ios", "WOMAN", "es_ES", "pantalon", 9, 9),
    ("2024-01-09", "Congo", "mobile-ios", "MAN", "fr_CG", "1e5", 1, 1),
    (None, "Namibia", None, None, None, None, None, None),
    ("9/1/2024", "Nowhere", "tv-os", "HOME", "en-US", "NaN", 1, 1),
    ("2024-01-09", "spain", "mobile-ios", "WOMAN", "es_ES", "falda", 1, 1),
    ("2024-01-09", None, "mobile-ios", "WOMAN", "es_ES", "falda", 1, 1),
]
COUNTRIES = [
    *[
        ("Spain", "ES"),
        ("España", "ES"),
        ("France", "FR"),
        ("Turkey", "TR"),
        ("Congo", "CG"),
        ("Congo", "CD"),
    ],
    *[("Namibia", "NA"), ("Nowhere", None), (None, "XX")],
]
TRANSLATIONS = [
    ("en", "es", "red dress", "vestido rojo"),
    ("en", "es", "red dress", "traje rojo"),
    ("fr", "es", "chemise", "camisa"),
    ("es", "es", "pantalon", "pantalón"),
    ("tr", "es", "elbise", "never used"),
    ("fr", "es", "00123", "never used"),
    ("en", "de", "Red Dress", "never used"),
]
EXPECTED_REPORT = [
    (
        "2024-01-01",
        "ES",
        "Spain",
        "mobile",
        "ios",
        "WOMAN",
        "en",
        "TEXT",
        "red dress",
        "vestido rojo",
        10,
        7,
    ),
    (
        "2024-01-01",
        "ES",
        "Spain",
        "mobile",
        "ios",
        "WOMAN",
        "en",
        "TEXT",
        "Red Dress",
        "Red Dress",
        1,
        1,
    ),
    (
        "2024-01-01",
        "FR",
        "France",
        "desktop",
        "",
        "MAN",
        "fr",
        "REFERENCE",
        "00123",
        "00123",
        5,
        5,
    ),
    (
        "2024-01-01",
        "FR",
        "France",
        "",
        "linux",
        "MAN",
        "fr",
        "TEXT",
        "chemise",
        "camisa",
        3,
        None,
    ),
    (
        "2024-01-01",
        "TR",
        "Turkey",
        "mobile",
        "android",
        "KIDS",
        "tr",
        "TEXT",
        "elbise",
        "elbise",
        8,
        6,
    ),
    (
        "2024-01-09",
        "ES",
        "Spain",
        "mobile",
        "ios",
        "WOMAN",
        "es",
        "TEXT",
        "pantalon",
        "pantalón",
        9,
        9,
    ),
    (
        "2024-01-09",
        "CG",
        "Congo",
        "mobile",
        "ios",
        "MAN",
        "fr",
        "REFERENCE",
        "1e5",
        "1e5",
        1,
        1,
    ),
    (
        "2024-01-09",
        "CD",
        "Congo",
        "mobile",
        "ios",
        "MAN",
        "fr",
        "REFERENCE",
        "1e5",
        "1e5",
        1,
        1,
    ),
    (None, "NA", "Namibia", None, None, None, None, "TEXT", None, None, None, None),
    (
        "9/1/2024",
        None,
        "Nowhere",
        "tv",
        "os",
        "HOME",
        "en-us",
        "TEXT",
        "NaN",
        "NaN",
        1,
        1,
    ),
]


def create_search_log_df(spark, rows):
    return create_local_df(spark, rows, RECORD_SCHEMA)


@pytest.fixture
def lookups(spark):
    log_schema = (
        "source_lang string, target_lang string, text string, translated string"
    )
    return create_local_df(spark, COUNTRIES, COUNTRY_SCHEMA), create_local_df(
        spark, TRANSLATIONS, log_schema
    )


def test_report_matches_expected_with_and_without_duplicates(spark, lookups):
    assert_same_rows(
        build_report(create_search_log_df(spark, RECORDS), *lookups), EXPECTED_REPORT
    )
    assert_same_rows(
        build_report(
            create_search_log_df(spark, RECORDS * 3), *[df.union(df) for df in lookups]
        ),
        EXPECTED_REPORT,
    )


def test_search_log_is_column_pruned_preaggregated_and_shuffled_once(spark):
    plan = get_physical_plan(queries.translated_report(spark, get_data_dir("sf0.001")))
    assert (
        sum(
            "Exchange hashpartitioning" in line and "local_date" in line
            for line in plan.splitlines()
        )
        == 1
    )
    assert "partial_max(searchs" in plan and plan.count("BroadcastHashJoin") == 3
    assert not any(
        "Sort" in line and "local_date" in line for line in plan.splitlines()
    )
    assert "received_at" not in plan and "Python" not in plan


def test_model_is_called_once_per_translatable_text(spark, tmp_path, lookups):
    model, get_calls = make_spy_model(tmp_path / "calls")
    other_date_rows = [("2024-02-02", *row[1:]) for row in RECORDS]
    report_df = publish_report(
        create_search_log_df(spark, RECORDS + other_date_rows),
        lookups[0],
        scratch_table(spark, "report"),
        model=model,
    )
    assert (
        report_df.filter(F.col("search_query_translated") == "[fr>es] chemise").count()
        == 2
    )
    assert report_df.count() == 2 * len(EXPECTED_REPORT)
    assert get_calls() == [
        ("en", "Red Dress"),
        ("en", "red dress"),
        ("es", "pantalon"),
        ("fr", "chemise"),
    ]


def test_model_is_called_only_for_texts_missing_from_translation_log(
    spark, tmp_path, lookups
):
    model, get_calls = make_spy_model(tmp_path / "calls")
    translations = dict(
        collect_rows(
            build_report(create_search_log_df(spark, RECORDS), *lookups, model).select(
                *REPORT_COLUMNS[8:10]
            )
        )
    )
    assert (translations["red dress"], translations["Red Dress"]) == (
        "vestido rojo",
        "[en>es] Red Dress",
    )
    assert get_calls() == [("en", "Red Dress")]


def test_cache_stores_translations_and_tracks_failures(
    spark, tmp_path, lookups, caplog
):
    spy_model, get_calls = make_spy_model(tmp_path / "calls")

    def flaky_model(text: str, source_lang: str, target_lang: str) -> str | None:
        if source_lang == "fr":
            raise TimeoutError("too slow")
        return (
            None if source_lang == "es" else spy_model(text, source_lang, target_lang)
        )

    records_df = create_search_log_df(spark, RECORDS)
    cache = TranslationCache(spark, str(tmp_path / "cache"))
    translations = dict(
        collect_rows(
            build_report(records_df, lookups[0], None, flaky_model, cache=cache)[
                REPORT_COLUMNS[8:10]
            ]
        )
    )
    assert (translations["red dress"], translations["chemise"]) == (
        "[en>es] red dress",
        "chemise",
    )
    expected_failures = [
        ("fr", "chemise", "TimeoutError: too slow", 1),
        ("es", "pantalon", "no answer", 1),
    ]
    assert_same_rows(cache.failures(), expected_failures)
    assert "2 texts stay untranslated" in caplog.text

    translations = dict(
        collect_rows(
            build_report(records_df, lookups[0], None, spy_model, cache=cache)[
                REPORT_COLUMNS[8:10]
            ]
        )
    )
    assert translations["chemise"] == "[fr>es] chemise" and cache.failures().isEmpty()
    assert get_calls() == [
        ("en", "Red Dress"),
        ("en", "red dress"),
        ("es", "pantalon"),
        ("fr", "chemise"),
    ]
    expected = [
        (*row[:9], "[en>es] Red Dress", *row[10:]) if row[8] == "Red Dress" else row
        for row in EXPECTED_REPORT
    ]
    assert_same_rows(build_report(records_df, *lookups, cache=cache), expected)


def test_preview_is_consistent_with_full_report(spark, tables):
    def get_row_key(row: tuple) -> tuple:
        return row[:2] + row[3:10]

    full_rows_by_key = {
        get_row_key(row): row
        for row in run_sql(build_statement("search_report"), tables)[1]
    }
    preview_rows = collect_rows(queries.search_report_preview(spark, tables))
    assert sum(row[-1] for row in preview_rows) == (50 if full_rows_by_key else 0)
    for row in preview_rows:
        full_row = full_rows_by_key[get_row_key(row)]
        assert all(
            row[index] is None or row[index] <= full_row[index] for index in (2, 10, 11)
        )


def test_export_is_sorted_by_date_and_respects_part_size_limit(spark, tables, tmp_path):
    part_bytes = 5000
    exported_rows = collect_rows(
        queries.report_export_csv(spark, tables, str(tmp_path / "export"), part_bytes)
    )
    expected = [
        (
            row[0],
            brute_force.format_csv_line(
                [
                    "" if value is None else " ".join(str(value).split("\n"))
                    for value in row
                ],
                ",",
            ),
        )
        for row in run_sql(build_statement("search_report"), tables)[1]
    ]
    assert_same_rows([row[:2] for row in exported_rows], expected)

    part_numbers = [
        part_no
        for *_, part_no in sorted(
            (day is not None, day, part_no) for day, _, part_no in exported_rows
        )
    ]
    assert part_numbers == sorted(part_numbers)
    lines_by_part = defaultdict(list)
    for _, line, part_no in exported_rows:
        lines_by_part[part_no].append(line)
    part_contents = [
        content
        for _, content in sorted(
            snapshot_files(tmp_path / "export" / "parts" / "search_report").items()
        )
    ]
    assert (
        max(lines_by_part, default=1)
        == len(part_contents)
        <= 1 + 4 * sum(map(len, part_contents)) / part_bytes
    )
    for part_no, content in enumerate(part_contents, start=1):
        header, *body = content.decode().removesuffix("\n").split("\n")
        assert header.split(",") == REPORT_COLUMNS and sorted(body) == sorted(
            lines_by_part[part_no]
        )
        assert len(content) <= part_bytes or len(body) == 1


def test_merge_is_idempotent_after_interruption(spark, tmp_path, lookups, monkeypatch):
    report = StoredReport(spark, str(tmp_path))
    report.replace(
        build_report(create_search_log_df(spark, RECORDS[:1] + RECORDS[3:]), *lookups)
    )
    other_week_files = snapshot_files(tmp_path / "data" / "week=2024-01-08")
    updates_df = build_report(create_search_log_df(spark, RECORDS[1:4]), *lookups)
    fail_once(monkeypatch, PartitionedTable, "append", after=True)
    with pytest.raises(InterruptedError):
        report.merge(updates_df)
    actions = ["updated", "inserted"] + ["unchanged"] * 8
    for _ in range(2):
        report.merge(updates_df)
        assert_same_rows(
            report.read_with_actions(),
            [(*row, action) for row, action in zip(EXPECTED_REPORT, actions)],
        )
    assert (
        other_week_files
        and snapshot_files(tmp_path / "data" / "week=2024-01-08") == other_week_files
    )


@pytest.mark.parametrize("built", [0, 6])
def test_interrupted_merge_tracks_deltas_in_new_partitions(
    spark, tmp_path, lookups, monkeypatch, built
):
    report = StoredReport(spark, str(tmp_path))
    report.replace(build_report(create_search_log_df(spark, RECORDS[:built]), *lookups))
    files_before = snapshot_files(tmp_path, "part-*")
    late_df = create_search_log_df(spark, RECORDS[built:])
    duplicated_df = late_df.withColumn("delivery", F.lit(1)).union(
        late_df.withColumn("delivery", F.lit(None))
    )
    fail_once(monkeypatch, PartitionedTable, "append", after=True)
    with pytest.raises(InterruptedError):
        report.merge_records(duplicated_df, *lookups, batch=F.col("delivery"))
    assert_same_rows(report.read(), EXPECTED_REPORT)
    report.merge_records(create_search_log_df(spark, []), *lookups)
    report.compact()
    assert_same_rows(report.read_as_stored().drop("folded_rows"), EXPECTED_REPORT)
    assert files_before.items() <= snapshot_files(tmp_path, "part-*").items()


def test_rebuild_dates_leaves_other_partitions_unchanged(spark, tmp_path, lookups):
    late_rows = [RECORDS[1], RECORDS[8], RECORDS[10]]
    report = StoredReport(spark, str(tmp_path), per="day")
    report.replace(
        build_report(
            create_search_log_df(
                spark, [row for row in RECORDS if row not in late_rows]
            ),
            *lookups,
        )
    )
    files_before = snapshot_files(tmp_path / "data", "part-*")
    for _ in range(2):
        dates_df = report.rebuild_dates(
            create_search_log_df(spark, late_rows),
            create_search_log_df(spark, RECORDS),
            *lookups,
        )
        assert_same_rows(dates_df, [("2024-01-01",), (None,)])
        assert_same_rows(report.read(), EXPECTED_REPORT)
    files_after = snapshot_files(tmp_path / "data", "part-*")
    assert [
        name.split("/")[0]
        for name in files_before
        if files_before[name] != files_after.get(name)
    ] == ["day=2024-01-01"]


def generate_records(spark, num_rows: int, date_expr: str, searchs: int = 1):
    column_exprs = [
        date_expr,
        "'Spain'",
        "'app-ios'",
        "'MAN'",
        "'es'",
        "sha1(string(id))",
        f"{searchs}L",
        "1L",
    ]
    return spark.range(num_rows).selectExpr(*column_exprs).toDF(*RECORD_COLUMNS)


def test_small_merge_across_many_partitions_has_low_write_amplification(
    spark, tmp_path, lookups
):
    weekly_date_expr = "string(date_add('2024-01-01', int(id % 10 * 7)))"
    report = StoredReport(spark, str(tmp_path))
    report.replace(
        build_report(generate_records(spark, 60_000, weekly_date_expr), *lookups)
    )
    files_before = snapshot_files(tmp_path, "part-*")
    report.merge(
        build_report(generate_records(spark, 20, weekly_date_expr, searchs=2), *lookups)
    )
    files_after = snapshot_files(tmp_path, "part-*")
    assert files_before.items() <= files_after.items()
    assert sum(map(len, files_after.values())) < 1.03 * sum(
        map(len, files_before.values())
    )
    assert collect_rows(report.read().agg(F.count("*"), F.sum("searchs"))) == [
        (60_000, 60_020)
    ]


def test_compaction_preserves_read_results(spark, tmp_path, lookups, monkeypatch):
    report = StoredReport(spark, str(tmp_path))
    report.replace(
        build_report(create_search_log_df(spark, RECORDS[:1] + RECORDS[3:6]), *lookups)
    )
    for batch in (RECORDS[1:4], RECORDS[3:8]):
        report.merge(build_report(create_search_log_df(spark, batch), *lookups))
    rows_before = collect_rows(report.read_with_actions())
    fail_once(monkeypatch, PartitionedTable, "_overwrite_partitions", after=True)
    with pytest.raises(InterruptedError):
        report.compact()
    assert_same_rows(report.read_with_actions(), rows_before)
    report.compact()
    assert_same_rows(report.read_with_actions(), rows_before)
    assert_same_rows(
        report.read_as_stored(),
        [(*row, n) for row, n in zip(EXPECTED_REPORT, [2, 1, 3, 2, 2, 1, 1, 1])],
    )
    compacted_files = snapshot_files(tmp_path, "part-*")
    assert len(compacted_files) == 2 and "Aggregate" not in get_physical_plan(
        report.read()
    )
    cli.main(["compact", str(tmp_path)])
    assert snapshot_files(tmp_path, "part-*") == compacted_files
    report.merge(build_report(create_search_log_df(spark, RECORDS), *lookups))
    assert_same_rows(report.read(), EXPECTED_REPORT)


def test_malformed_dates_share_a_bounded_number_of_partitions(
    spark, tmp_path, lookups, monkeypatch
):
    date_expr = "concat('day ', id)"
    initial_df = generate_records(spark, 50_000, date_expr)
    late_df = generate_records(spark, 100, date_expr, searchs=5)
    report = StoredReport(spark, str(tmp_path), per="day")
    report.replace(build_report(initial_df.limit(0), *lookups))
    assert report.rebuild_dates(initial_df, initial_df, *lookups).count() == 50_000
    files_before = snapshot_files(tmp_path, "part-*")

    def count_rows_and_searches() -> tuple[int, int]:
        return tuple(report.read().agg(F.count("*"), F.sum("searchs")).first())

    fail_once(monkeypatch, PartitionedTable, "append", after=True)
    with pytest.raises(InterruptedError):
        report.rebuild_dates(late_df, initial_df.union(late_df), *lookups)
    assert count_rows_and_searches() == (50_000, 50_000)
    report.rebuild_dates(late_df, initial_df.union(late_df), *lookups)
    assert count_rows_and_searches() == (50_000, 50_400)
    assert (
        files_before.items() <= snapshot_files(tmp_path, "part-*").items()
        and len(report.table.partitions()) == 16
    )
    report.compact()
    assert (
        count_rows_and_searches() == (50_000, 50_400)
        and report.read_as_stored().count() == 50_000
    )


def test_retranslate_is_idempotent(spark, tmp_path, lookups):
    countries_df, translations_df = lookups
    report = StoredReport(spark, str(tmp_path))
    report.replace(
        build_report(
            create_search_log_df(spark, RECORDS),
            countries_df,
            translations_df.filter("translated < 'v' AND text != 'chemise'"),
        )
    )
    changes_df = report.retranslate(translations_df).select(
        "old_translated", "new_translated"
    )
    assert_same_rows(
        changes_df, [("traje rojo", "vestido rojo"), ("chemise", "camisa")]
    )
    files_before = snapshot_files(tmp_path / "data")
    assert (
        report.retranslate(translations_df).isEmpty()
        and snapshot_files(tmp_path / "data") == files_before
    )
    assert_same_rows(report.read(), EXPECTED_REPORT)
