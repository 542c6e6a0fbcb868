-- uses: described_report
SELECT local_date, country_iso, country_name, device, so, universo, language, query_type, search_query,
       CASE WHEN query_type = 'TEXT' AND supported THEN '[' || language || '>es] ' || search_query
            ELSE search_query END AS search_query_translated,
       searchs, sessions
FROM described_report
