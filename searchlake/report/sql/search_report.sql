-- uses: described_report
SELECT local_date, country_iso, country_name, device, so, universo, language, query_type, search_query,
       search_query_translated, searchs, sessions
FROM described_report
