SELECT * EXCLUDE (received_at),
       [p FOR p IN [
           CASE WHEN local_date IS NULL OR NOT regexp_full_match(local_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR local_date < '0001' OR try_cast(local_date AS DATE) IS NULL THEN 'date' END,
           CASE WHEN device IS NULL OR NOT regexp_matches(device, '^[^-]+-[^-]') THEN 'device' END,
           CASE WHEN language IS NULL OR NOT regexp_matches(language, '^ *[A-Za-z]{2} *(_|$)') THEN 'language' END,
           CASE WHEN search_query IS NULL OR trim(search_query, ' ') = '' THEN 'query' END,
           CASE WHEN searchs IS NULL OR sessions IS NULL OR searchs < 0 OR sessions < 0 THEN 'count' END,
           CASE WHEN sessions > searchs THEN 'sessions' END
       ] IF p IS NOT NULL] AS problems
FROM search_records
WHERE len(problems) > 0
