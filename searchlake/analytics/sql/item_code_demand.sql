-- uses: described_report
SELECT item_code, coalesce(sum(searchs), 0)::BIGINT AS searchs, count(DISTINCT country_iso) AS country_count,
       first(country_iso ORDER BY country_searchs DESC, country_iso) FILTER (country_iso IS NOT NULL)
           AS top_country_iso,
       min(search_day) AS first_day, max(search_day) AS last_day, count(DISTINCT search_day) AS active_days
FROM (SELECT *, trim(search_query, ' ') AS item_code,
             sum(coalesce(searchs, 0)) OVER (PARTITION BY trim(search_query, ' '), country_iso) AS country_searchs
      FROM described_report
      WHERE query_type = 'REFERENCE')
GROUP BY ALL
