-- uses: described_records
SELECT *, sum(row_count) OVER (PARTITION BY country ORDER BY delay_days) / sum(row_count) OVER (PARTITION BY country)
           AS arrived_share
FROM (SELECT country, (received_at::DATE - search_day)::INTEGER AS delay_days, count(*) AS row_count
      FROM described_records
      WHERE received_at IS NOT NULL AND search_day IS NOT NULL
      GROUP BY ALL)
