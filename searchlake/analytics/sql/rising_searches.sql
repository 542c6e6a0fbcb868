-- uses: described_report
WITH weekly AS (
    SELECT date_trunc('week', search_day)::DATE AS week_start, search_query_translated AS text,
           coalesce(sum(searchs), 0)::BIGINT AS searchs
    FROM described_report
    WHERE search_query_translated IS NOT NULL AND search_day IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, text)::INTEGER AS position,
       text AS search_query_translated, searchs, previous_searchs, gain
FROM (SELECT w.*, coalesce(p.searchs, 0) AS previous_searchs, w.searchs - coalesce(p.searchs, 0) AS gain
      FROM weekly w LEFT JOIN weekly p ON p.text = w.text AND p.week_start = w.week_start - 7)
WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY position <= 20
