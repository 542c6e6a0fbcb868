-- uses: described_report
SELECT month_start, country_iso, universo,
       row_number() OVER (PARTITION BY month_start, country_iso, universo
                          ORDER BY searchs DESC, search_query_translated)::INTEGER AS position,
       search_query_translated, searchs, sessions
FROM (SELECT date_trunc('month', search_day)::DATE AS month_start, country_iso, universo, search_query_translated,
             coalesce(sum(searchs), 0)::BIGINT AS searchs, coalesce(sum(sessions), 0)::BIGINT AS sessions
      FROM described_report
      WHERE query_type = 'TEXT' AND search_query_translated IS NOT NULL AND search_day IS NOT NULL
      GROUP BY ALL)
QUALIFY position <= 10
