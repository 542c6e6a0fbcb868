"""Tests for audit and analytics jobs on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from searchlake.jobs import JOBS
from tests.support import assert_same_rows, write_tables

COUNTRIES = [("Spain", "ES"), ("Spain", "ES"), ("France", "FR")]
TRANSLATIONS = [
    ("fr", "es", "robe", "vestido", None),
    ("en", "es", "dress", "vestido", None),
]
RECORDS = [
    ("2024-03-04", "Spain", "app-ios", "MAN", "fr", "robe", 4, 2, datetime(2024, 3, 5)),
    ("2024-03-04", "Spain", "app-ios", "MAN", "fr", "robe", 3, 1, datetime(2024, 3, 7)),
    (
        "2024-03-04",
        "France",
        "app-ios",
        "MAN",
        "en",
        "dress",
        6,
        3,
        datetime(2024, 3, 5),
    ),
    (
        "2024-03-04",
        "Spain",
        "web-linux",
        "MAN",
        "fr",
        "007",
        4,
        1,
        datetime(2024, 3, 5),
    ),
    (
        "2024-03-11",
        "Spain",
        "app-ios",
        "MAN",
        "fr",
        "robe",
        12,
        2,
        datetime(2024, 3, 12),
    ),
    (
        "2024-03-11",
        "France",
        "app-ios",
        "MAN",
        "fr",
        "jupe",
        2,
        1,
        datetime(2024, 3, 12),
    ),
    ("2024-03-11", " spain", "app-ios", "MAN", "fr", "jupe", 5, 1, None),
]
MARCH = date(2024, 3, 1)
FIRST_WEEK = date(2024, 3, 4)
SECOND_WEEK = date(2024, 3, 11)
EXPECTED_RESULTS = {
    "late_rows_profile": [
        ("Spain", 1, 3, 0.75),
        ("Spain", 3, 1, 1.0),
        ("France", 1, 2, 1.0),
    ],
    "country_fanout": [("Spain", 2, 1, 4, 4)],
    "unmatched_countries": [(" spain", 1, 5, "Spain")],
    "report_reconciliation": [
        ("2024-03-04", 4, 0, 7, 3, 17, 28, 14),
        ("2024-03-11", 3, 1, 3, 2, 19, 26, 14),
    ],
    "item_code_demand": [("007", 4, 1, "ES", FIRST_WEEK, FIRST_WEEK, 1)],
    "cross_language_demand": [
        ("vestido", 22, 7, 2, 2, 2, "robe"),
        ("jupe", 2, 1, 1, 1, 1, "jupe"),
    ],
    "market_overlap": [("ES", "FR", 1, 0.75)],
    "new_queries_weekly": [
        ("fr", FIRST_WEEK, 1, 1, 0, 1),
        ("fr", SECOND_WEEK, 2, 1, 1, 2),
        ("en", FIRST_WEEK, 1, 1, 0, 1),
    ],
    "rising_searches": [
        (SECOND_WEEK, 1, "jupe", 2, 0, 2),
        (SECOND_WEEK, 2, "vestido", 12, 10, 2),
    ],
    "top_searches_by_market": [
        (MARCH, "ES", "MAN", 1, "vestido", 16, 4),
        (MARCH, "FR", "MAN", 1, "vestido", 6, 3),
        (MARCH, "FR", "MAN", 2, "jupe", 2, 1),
    ],
    "device_system_share": [
        ("ES", "app", "ios", 16, 0.8, 0.0, 4.0),
        ("ES", "web", "linux", 4, 0.2, 1.0, 4.0),
        ("FR", "app", "ios", 8, 1.0, 0.0, 2.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_expected_results_on_two_week_dataset(spark, tmp_path, job):
    folder = write_tables(
        tmp_path, search_records=RECORDS, countries=COUNTRIES, translations=TRANSLATIONS
    )
    assert_same_rows(JOBS[job](spark, folder), EXPECTED_RESULTS[job])


def make_record(
    query="robe", searchs=1, day="2024-03-04", country="Spain", received=None
):
    return (
        day,
        country,
        "app-ios",
        "MAN",
        "fr_FR",
        query,
        searchs,
        1,
        received and datetime.fromisoformat(received),
    )


def run(
    spark,
    folder,
    job: str,
    records: list[tuple],
    translations: dict[str, str] | None = None,
):
    translation_rows = [
        ("fr", "es", *pair, None) for pair in (translations or {}).items()
    ]
    return JOBS[job](
        spark,
        write_tables(
            folder,
            search_records=records,
            countries=COUNTRIES,
            translations=translation_rows,
        ),
    )


def test_malformed_dates(spark, tmp_path):
    records = [
        make_record(),
        make_record(day="2024-3-5", searchs=2),
        make_record(day="2024-3-5", searchs=None),
        make_record(day="05/03/2024", received="2024-03-06"),
        make_record(day="06/03/2024", received="2024-06-04"),
        make_record(day="2024-02-30"),
        make_record(day=None),
    ]
    assert_same_rows(
        run(spark, tmp_path, "malformed_dates", records),
        [
            ("2024-3-5", 2, 2, date(2024, 3, 5)),
            ("05/03/2024", 1, 1, date(2024, 3, 5)),
            ("06/03/2024", 1, 1, date(2024, 6, 3)),
            ("2024-02-30", 1, 1, None),
            (None, 1, 1, None),
        ],
    )


def test_borrowed_translations(spark, tmp_path):
    query_counts = {
        "chemise": 3,
        "chemisse": 1,
        "chemize": 1,
        "pantalon": 2,
        "pantalom": 1,
        "chaussure": 1,
    }
    records = [
        make_record(query)
        for query, count in query_counts.items()
        for _ in range(count)
    ]
    result = run(
        spark,
        tmp_path,
        "borrowed_translations",
        records,
        {"chemise": "camisa", "chemize": "blusa"},
    )
    assert_same_rows(result, [("fr", "chemisse", 1, "chemise", "camisa")])


def test_quantiles_return_exact_input_values_beyond_double_precision(spark, tmp_path):
    large_int = 2**53 + 1
    records = [
        make_record(searchs=value, country=None)
        for value in [-1] * 5 + [large_int] * 4 + [large_int + 2, None]
    ]
    expected = [
        (None, 500, 10, -1),
        (None, 900, 10, large_int),
        (None, 990, 10, large_int + 2),
        (None, 999, 10, large_int + 2),
    ]
    assert_same_rows(
        run(spark, tmp_path, "approx_searchs_quantiles", records), expected
    )
