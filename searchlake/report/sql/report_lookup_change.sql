-- uses: search_report, uploaded_countries
SELECT unnest(coalesce(o.key, n.key)),
       CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.country_name AS old_country_name, n.country_name AS new_country_name,
       o.searchs AS old_searchs, n.searchs AS new_searchs, o.sessions AS old_sessions, n.sessions AS new_sessions
FROM (SELECT struct_pack(local_date, country_iso, device, so, universo, language, query_type, search_query) AS key,
             country_name, searchs, sessions
      FROM search_report) o
FULL JOIN (
    SELECT struct_pack(local_date, country_iso, device, so, universo := section, language, query_type, search_query)
               AS key,
           max(country) AS country_name, max(searchs) AS searchs, max(sessions) AS sessions
    FROM described_records JOIN uploaded_countries USING (country)
    GROUP BY 1
) n ON o.key IS NOT DISTINCT FROM n.key
WHERE (o.country_name, o.searchs, o.sessions) IS DISTINCT FROM (n.country_name, n.searchs, n.sessions)
