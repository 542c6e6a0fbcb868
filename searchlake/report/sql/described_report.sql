-- uses: joined_records
SELECT local_date, country_iso, device, so, universo, language, query_type, search_query, search_day, supported,
       max(country) AS country_name, max(translated) AS answer,
       coalesce(max(translated), search_query) AS search_query_translated,
       max(searchs) AS searchs, max(sessions) AS sessions
FROM joined_records
LEFT JOIN translations
       ON source_lang = CASE WHEN query_type = 'TEXT' AND supported THEN language END
      AND text = search_query AND target_lang = 'es'
GROUP BY local_date, country_iso, device, so, universo, language, query_type, search_query, search_day, supported
