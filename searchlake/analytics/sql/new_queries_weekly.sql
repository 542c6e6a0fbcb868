-- uses: described_report
WITH sightings AS (
    SELECT *, list(week_start) OVER (PARTITION BY language, search_query) AS weeks
    FROM (SELECT DISTINCT language, search_query, date_trunc('week', search_day)::DATE AS week_start
          FROM described_report
          WHERE query_type = 'TEXT' AND search_query IS NOT NULL AND search_day IS NOT NULL)
)
SELECT *, sum(new_count) OVER (PARTITION BY language ORDER BY week_start)::BIGINT AS known_count
FROM (SELECT language, week_start, count(*) AS query_count, count(*) FILTER (week_start = list_min(weeks)) AS new_count,
             count(*) FILTER (list_contains(weeks, week_start - 7)) AS retained_count
      FROM sightings GROUP BY ALL)
