-- uses: described_records
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       coalesce(sum(searchs), 0)::BIGINT AS searchs,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM countries c WHERE c.country = r.country)) AS unknown_country_rows,
       count(*) - count(search_day) AS bad_date_rows,
       count(*) FILTER (received_at::DATE > search_day + 1) AS late_rows
FROM described_records r
WHERE received_at IS NOT NULL
GROUP BY 1
