SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(min(number)::VARCHAR, min(value)) AS min_value, coalesce(max(number)::VARCHAR, max(value)) AS max_value,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name, value, count(*) AS n,
             CASE WHEN column_name IN ('searchs', 'sessions') THEN try_cast(value AS BIGINT) END AS number
      FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM search_records)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (
               local_date, country, device, section, language, search_query, searchs, sessions))
      GROUP BY column_name, value)
RIGHT JOIN (SELECT unnest(['local_date', 'country', 'device', 'section', 'language', 'search_query', 'searchs',
                           'sessions']) AS column_name) USING (column_name)
GROUP BY column_name
