-- uses: joined_records
SELECT local_date, country_iso, country, device, so, universo, language, query_type, search_query,
       CASE WHEN query_type = 'TEXT' AND supported THEN language END AS language_ok, searchs, sessions
FROM joined_records
