-- uses: daily_searches
SELECT *, avg(searchs) OVER (by_day ROWS 6 PRECEDING) AS mean_7d, searchs - lag(searchs, 7) OVER by_day AS week_change
FROM (SELECT country_iso, search_day, coalesce(searchs, 0) AS searchs
      FROM (SELECT country_iso,
                   unnest(generate_series(min(search_day), max(search_day), INTERVAL 1 DAY))::DATE AS search_day
            FROM daily_searches GROUP BY country_iso)
      LEFT JOIN daily_searches USING (country_iso, search_day))
WINDOW by_day AS (PARTITION BY country_iso ORDER BY search_day)
