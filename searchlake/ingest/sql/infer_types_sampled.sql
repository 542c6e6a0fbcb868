-- uses: column_types
SELECT dataset, position, column_name, column_type, (null_count + value_count)::INTEGER AS sampled_rows
FROM column_types
WHERE scope = 'sample'
