-- uses: joined_records
SELECT local_date, bool_or(has_new) AS replaced,
       count(*) FILTER (has_old) AS rows_before, count(*) AS rows_after,
       coalesce(sum(old_searchs), 0)::BIGINT AS searchs_before, coalesce(sum(searchs), 0)::BIGINT AS searchs_after
FROM (SELECT local_date, country_iso, device, so, universo, language, query_type, search_query,
             bool_or(is_new) AS has_new, bool_or(NOT is_new) AS has_old,
             max(searchs) FILTER (NOT is_new) AS old_searchs, max(searchs) AS searchs
      FROM (SELECT *, coalesce(received_at >= TIMESTAMP '2024-06-01', false) AS is_new FROM joined_records)
      GROUP BY ALL)
GROUP BY local_date
