-- uses: dataset_lines
SELECT * EXCLUDE (too_wide),
       CASE WHEN value_count = 0 OR (integer_count = value_count AND too_wide > 0) THEN 'string'
            WHEN integer_count = value_count AND null_count = 0 THEN 'bigint'
            WHEN number_count = value_count THEN 'double'
            WHEN boolean_count = value_count AND null_count = 0 THEN 'boolean'
            ELSE 'string' END AS column_type
FROM (SELECT scope, dataset, position, column_name,
             count(line_no) - count(v) AS null_count, count(v) AS value_count,
             count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+')) AS integer_count,
             count(*) FILTER (regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?'))
                 AS number_count,
             count(*) FILTER (lower(v) IN ('true', 'false')) AS boolean_count,
             count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NULL) AS too_wide
      FROM (SELECT h.*, l.line_no, trim(l.fields[position], ' ') AS v
            FROM (SELECT *, unnest(['sample', 'full']) AS scope
                  FROM (SELECT dataset, len(fields) AS width, unnest(fields) AS column_name,
                               generate_subscripts(fields, 1)::INTEGER AS position
                        FROM dataset_lines WHERE in_first_file AND line_rank = 1)) h
            LEFT JOIN dataset_lines l
                   ON l.dataset = h.dataset AND len(l.fields) = width AND line_rank > 1
                  AND (scope = 'full' OR (in_first_file AND line_rank <= 101)))
      GROUP BY ALL)
