-- uses: described_report
WITH daily AS (
    SELECT search_query, search_day, coalesce(sum(searchs), 0)::BIGINT AS searchs
    FROM described_report
    WHERE search_query IS NOT NULL AND search_day IS NOT NULL
    GROUP BY ALL
)
SELECT d.search_query, d.search_day, d.searchs, count(*)::INTEGER AS history_days, median(h.searchs) AS baseline
FROM daily d JOIN daily h ON h.search_query = d.search_query AND d.search_day - h.search_day BETWEEN 1 AND 28
GROUP BY ALL
HAVING history_days >= 7 AND baseline > 0 AND d.searchs >= 5 * baseline
