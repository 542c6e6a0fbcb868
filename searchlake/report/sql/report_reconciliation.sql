-- uses: joined_records, search_report
SELECT i.local_date, input_rows, dropped_rows,
       coalesce(j.n, 0) AS joined_rows, coalesce(r.n, 0) AS report_rows,
       coalesce(i.searchs, 0)::BIGINT AS input_searchs,
       coalesce(j.searchs, 0)::BIGINT AS joined_searchs,
       coalesce(r.searchs, 0)::BIGINT AS report_searchs
FROM (SELECT local_date, count(*) AS input_rows, sum(searchs) AS searchs,
             count(*) FILTER (NOT EXISTS (SELECT 1 FROM countries c WHERE c.country = s.country)) AS dropped_rows
      FROM search_records s GROUP BY 1) i
LEFT JOIN (SELECT local_date, count(*) AS n, sum(searchs) AS searchs FROM joined_records GROUP BY 1) j
       ON j.local_date IS NOT DISTINCT FROM i.local_date
LEFT JOIN (SELECT local_date, count(*) AS n, sum(searchs) AS searchs FROM search_report GROUP BY 1) r
       ON r.local_date IS NOT DISTINCT FROM i.local_date
