-- uses: described_report
SELECT country_iso, search_day, coalesce(sum(searchs), 0)::BIGINT AS searchs
FROM described_report
WHERE country_iso IS NOT NULL AND search_day IS NOT NULL
GROUP BY ALL
