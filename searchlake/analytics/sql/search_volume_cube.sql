-- uses: search_report
SELECT grouping(country_iso, device, universo, query_type)::INTEGER AS rolled_up,
       country_iso, device, universo, query_type, count(*) AS report_rows,
       coalesce(sum(searchs), 0)::BIGINT AS searchs, coalesce(sum(sessions), 0)::BIGINT AS sessions,
       count(DISTINCT search_query) AS query_count
FROM search_report
GROUP BY CUBE (country_iso, device, universo, query_type)
HAVING count(*) > 0
