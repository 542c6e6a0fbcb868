-- uses: described_report
SELECT language, supported, count(*) AS report_rows, count(DISTINCT search_query) AS texts,
       length(string_agg(DISTINCT search_query, '')) AS text_chars,
       count(DISTINCT search_query) FILTER (answer IS NOT NULL) AS covered_texts,
       coalesce(sum(r.searchs), 0)::BIGINT AS searchs,
       coalesce(sum(r.searchs) FILTER (answer IS NOT NULL), 0)::BIGINT AS covered_searchs
FROM described_report r
WHERE query_type = 'TEXT' AND search_query IS NOT NULL
GROUP BY ALL
