SELECT *, (SELECT count(*) FROM search_records r WHERE r.country = c.country) AS record_rows,
       (SELECT count(*) FROM search_records r WHERE r.country = c.country) * (lookup_rows - 1) AS extra_rows
FROM (SELECT country, count(*) AS lookup_rows, count(DISTINCT [country_iso]) AS code_count
      FROM countries
      WHERE country IS NOT NULL
      GROUP BY country
      HAVING count(*) > 1) c
