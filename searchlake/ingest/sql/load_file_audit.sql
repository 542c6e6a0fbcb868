-- uses: judged_record_lines
SELECT file_name,
       CASE WHEN lower(file_name) NOT LIKE '%.csv' THEN 'IGNORED' WHEN count(reason) = 0 THEN 'LOADED'
            WHEN count(reason) = count(line_no) THEN 'FAILED' ELSE 'PARTIAL' END AS status,
       count(line_no) AS rows_read, count(line_no) - count(reason) AS rows_loaded,
       min(line_no) FILTER (reason IS NOT NULL) AS first_error_line,
       arg_min(reason, line_no) FILTER (reason IS NOT NULL) AS first_error
FROM (SELECT DISTINCT file_name FROM upload_lines WHERE folder = 'records')
LEFT JOIN judged_record_lines USING (file_name)
GROUP BY file_name
