-- uses: described_records
SELECT local_date, row_count, searchs,
       CASE WHEN year_first >= DATE '0001-01-01' THEN year_first
            WHEN day_first IS NULL OR abs(arrival - month_first) < abs(arrival - day_first) THEN month_first
            ELSE day_first END AS suggestion
FROM (SELECT local_date, count(*) AS row_count, coalesce(sum(searchs), 0)::BIGINT AS searchs,
             min(received_at)::DATE AS arrival,
             try_cast(regexp_extract(local_date, '^ *([0-9]{4}(-[0-9]{1,2}){2})([ T]|$)', 1) AS DATE) AS year_first,
             try_strptime(trim(local_date, ' '), '%d/%m/%Y')::DATE AS day_first,
             try_strptime(trim(local_date, ' '), '%m/%d/%Y')::DATE AS month_first
      FROM described_records
      WHERE search_day IS NULL
      GROUP BY local_date)
