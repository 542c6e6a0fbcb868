-- uses: search_report
SELECT r.*, w.folded_rows
FROM search_report r
JOIN (
    SELECT local_date, country_iso, device, so, universo, language, query_type, search_query,
           count(DISTINCT coalesce(CAST(date_trunc('week', received_at) AS VARCHAR), 'never')) AS folded_rows
    FROM joined_records
    GROUP BY ALL
) w
  ON (r.local_date, r.country_iso, r.device, r.so, r.universo, r.language, r.query_type, r.search_query)
     IS NOT DISTINCT FROM
     (w.local_date, w.country_iso, w.device, w.so, w.universo, w.language, w.query_type, w.search_query)
