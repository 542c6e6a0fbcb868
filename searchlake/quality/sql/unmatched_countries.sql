SELECT *, (SELECT min(c.country) FROM countries c WHERE lower(trim(c.country, ' ')) = lower(trim(u.country, ' ')))
           AS suggestion
FROM (SELECT country, count(*) AS row_count, coalesce(sum(searchs), 0)::BIGINT AS searchs
      FROM search_records ANTI JOIN countries USING (country)
      GROUP BY country) u
