-- uses: search_report
SELECT country_iso, device, so, sum(n)::BIGINT AS searchs,
       sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY country_iso), 0) AS country_share,
       sum(CASE WHEN query_type = 'REFERENCE' THEN n ELSE 0 END) / nullif(sum(n), 0) AS reference_share,
       sum(n) FILTER (is_complete) / nullif(sum(sessions) FILTER (is_complete), 0) AS searchs_per_session
FROM (SELECT *, coalesce(searchs, 0) AS n, searchs IS NOT NULL AND sessions IS NOT NULL AS is_complete
      FROM search_report)
GROUP BY country_iso, device, so
