SELECT window_start, section,
       row_number() OVER (PARTITION BY window_start, section ORDER BY searchs DESC, search_query)::INTEGER AS position,
       search_query, searchs
FROM (SELECT window_start, section, search_query, coalesce(sum(searchs), 0)::BIGINT AS searchs
      FROM (SELECT *, received_at::DATE - unnest(range(7))::INTEGER AS window_start FROM search_records)
      WHERE received_at IS NOT NULL AND search_query IS NOT NULL
      GROUP BY ALL)
QUALIFY position <= 5
