SELECT folder AS dataset, file_name, line_no, line_text,
       row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) AS line_rank,
       file_name = min(file_name) OVER (PARTITION BY folder) AS in_first_file,
       CASE WHEN regexp_full_match(line_text || ',', '([ \t\r]*("([^"]|"")*"[ \t\r]*|[^," \t\r][^,]*)?,)+')
            THEN [nullif(nullif(v, ''), 'NULL')
                  FOR v IN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                            FOR f IN regexp_extract_all(
                                line_text || ',', '[ \t\r]*("(?:[^"]|"")*"|[^,]*?)[ \t\r]*,', 1)]]
       END AS fields
FROM upload_lines
WHERE folder NOT LIKE '%/%' AND lower(file_name) LIKE '%.csv'
