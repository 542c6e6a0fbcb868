-- uses: dataset_lines
SELECT dataset, file_name, line_no, fields FROM dataset_lines WHERE line_rank > 1
