-- uses: described_report
SELECT language, search_query, coalesce(sum(searchs), 0)::BIGINT AS searchs
FROM described_report
WHERE query_type = 'TEXT' AND search_query IS NOT NULL AND supported AND answer IS NULL
GROUP BY ALL
