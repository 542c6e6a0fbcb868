-- uses: judged_record_lines
SELECT file_name, line_no, reason, column_name, line_text FROM judged_record_lines WHERE reason IS NOT NULL
