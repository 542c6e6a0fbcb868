-- uses: column_types
SELECT dataset, position, column_name, column_type, null_count, value_count, integer_count, number_count, boolean_count
FROM column_types
WHERE scope = 'full'
