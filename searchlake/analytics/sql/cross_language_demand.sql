-- uses: search_report
SELECT search_query_translated,
       coalesce(sum(searchs), 0)::BIGINT AS searchs, coalesce(sum(sessions), 0)::BIGINT AS sessions,
       count(DISTINCT language) AS language_count, count(DISTINCT country_iso) AS country_count,
       count(DISTINCT search_query) AS wording_count,
       first(search_query ORDER BY wording_searchs DESC, search_query) AS top_wording
FROM (SELECT *, sum(coalesce(searchs, 0)) OVER (PARTITION BY search_query_translated, search_query) AS wording_searchs
      FROM search_report
      WHERE query_type = 'TEXT' AND search_query_translated IS NOT NULL)
GROUP BY ALL
