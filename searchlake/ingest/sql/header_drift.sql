-- uses: dataset_lines
WITH headers AS (
    SELECT *, [coalesce(f, '') FOR f IN fields] AS names, [lower(coalesce(f, '')) FOR f IN fields] AS lowered
    FROM dataset_lines
    WHERE line_rank = 1
)
SELECT h.dataset, h.file_name, len(h.names)::INTEGER AS column_count,
       CASE WHEN h.names IS NULL OR d.names IS NULL THEN 'broken' WHEN h.names = d.names THEN 'same'
            WHEN h.lowered = d.lowered THEN 'case' WHEN list_sort(h.lowered) = list_sort(d.lowered) THEN 'reordered'
            ELSE 'different' END AS verdict
FROM headers h JOIN headers d ON d.dataset = h.dataset AND d.in_first_file
