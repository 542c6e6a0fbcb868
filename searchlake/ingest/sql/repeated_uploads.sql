-- uses: dataset_lines
SELECT dataset, file_name, len(lines) AS data_lines,
       min(file_name) OVER (PARTITION BY dataset, lines) AS same_order_as,
       min(file_name) OVER (PARTITION BY dataset, list_sort(lines)) AS same_lines_as
FROM (SELECT dataset, file_name, list(line_text ORDER BY line_no) AS lines
      FROM dataset_lines WHERE line_rank > 1 GROUP BY ALL)
