-- uses: dataset_lines
SELECT *,
       CASE WHEN len(fields) <> 8 THEN NULL
            WHEN fields[7] IS NOT NULL AND counts[1] IS NULL THEN 'searchs'
            WHEN fields[8] IS NOT NULL AND counts[2] IS NULL THEN 'sessions' END AS column_name,
       CASE WHEN fields IS NULL THEN 'quote' WHEN len(fields) <> 8 THEN 'field_count'
            WHEN column_name IS NOT NULL THEN 'cast' END AS reason
FROM (SELECT *,
             [CASE WHEN regexp_full_match(trim(v, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?')
                   THEN try_cast(try_cast(trim(v, ' ') AS DECIMAL(38, 0)) AS BIGINT) END FOR v IN fields[7:8]] AS counts
      FROM dataset_lines
      WHERE dataset = 'records' AND line_rank > 1)
