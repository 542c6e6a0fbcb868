-- uses: search_report
SELECT r.*,
       CASE WHEN e.query_type IS NULL THEN 'inserted'
            WHEN (e.country_name, e.searchs, e.sessions) IS DISTINCT FROM (r.country_name, r.searchs, r.sessions)
            THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM search_report r
LEFT JOIN (
    SELECT local_date, country_iso, device, so, universo, language, query_type, search_query,
           max(country) AS country_name, max(searchs) AS searchs, max(sessions) AS sessions
    FROM joined_records
    WHERE received_at IS NULL OR received_at < TIMESTAMP '2024-06-01'
    GROUP BY ALL
) e
  ON (r.local_date, r.country_iso, r.device, r.so, r.universo, r.language, r.query_type, r.search_query)
     IS NOT DISTINCT FROM
     (e.local_date, e.country_iso, e.device, e.so, e.universo, e.language, e.query_type, e.search_query)
