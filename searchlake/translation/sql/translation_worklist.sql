-- uses: untranslated_texts
SELECT *, row_number() OVER by_demand AS priority,
       (sum(length(search_query)) OVER by_demand)::BIGINT AS running_chars,
       (sum(searchs) OVER by_demand)::BIGINT AS running_searchs
FROM untranslated_texts
WINDOW by_demand AS (ORDER BY searchs DESC, language, search_query)
