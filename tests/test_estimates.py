"""Compare approximate aggregations with exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from searchlake.analytics import queries
from searchlake.statements import build_statement
from tests.support import collect_rows, run_sql, read_table_rows


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact_sql = f"""
        SELECT country, date_trunc('month', search_day)::DATE AS month, count(*), count(DISTINCT search_query)
        FROM ({build_statement("described_records")})
        WHERE country IS NOT NULL AND search_query IS NOT NULL AND search_day IS NOT NULL
        GROUP BY CUBE (country, month) HAVING count(*) > 0"""
    expected = {row[:2]: row[2:] for row in run_sql(exact_sql, tables)[1]}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_distinct_queries(spark, tables))
    }
    assert actual.keys() == expected.keys()
    for key, (n_rows, n_distinct) in expected.items():
        assert actual[key][0] == n_rows and abs(actual[key][1] - n_distinct) <= max(
            2, 0.05 * n_distinct
        )


def test_approx_frequent_queries_has_no_false_negatives(spark, tables):
    counts = Counter(
        row[5]
        for row in read_table_rows(tables, "search_records")
        if row[5] is not None
    )
    tolerance = counts.total() / 2000
    actual = collect_rows(queries.approx_frequent_queries(spark, tables))
    assert {query for query, count in counts.items() if count >= 2 * tolerance} <= {
        row[0] for row in actual
    }
    for query, estimate, total in actual:
        assert (
            counts[query] >= tolerance
            and abs(estimate - counts[query]) <= tolerance
            and total == counts.total()
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    values = defaultdict(list)
    for row in sorted(
        (
            row
            for row in read_table_rows(tables, "search_records")
            if row[6] is not None
        ),
        key=lambda row: row[6],
    ):
        values[row[1]].append(row[6])
    actual = collect_rows(queries.approx_searchs_quantiles(spark, tables))
    assert Counter(row[:2] for row in actual) == {
        (name, level): 1 for name in values for level in (500, 900, 990, 999)
    }
    for country, per_mille, n_rows, value in actual:
        min_rank = bisect_left(values[country], value) + 1
        max_rank = bisect_right(values[country], value)
        tolerance = 1 + 0.0005 * n_rows
        assert n_rows == len(values[country]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= math.ceil(per_mille * n_rows / 1000)
            <= max_rank + tolerance
        )
