-- uses: joined_records
SELECT local_date, country_iso, device, so, universo, language, query_type, search_query, count(*) AS versions,
       min(searchs) AS min_searchs, max(searchs) AS max_searchs,
       min(sessions) AS min_sessions, max(sessions) AS max_sessions, NOT bool_or(is_shown) AS mixed
FROM (SELECT *, searchs IS NOT DISTINCT FROM max(searchs) OVER same_key
                AND sessions IS NOT DISTINCT FROM max(sessions) OVER same_key AS is_shown
      FROM (SELECT DISTINCT local_date, country_iso, device, so, universo, language, query_type, search_query,
                   searchs, sessions
            FROM joined_records)
      WINDOW same_key AS (
          PARTITION BY local_date, country_iso, device, so, universo, language, query_type, search_query))
GROUP BY ALL
HAVING count(*) > 1
