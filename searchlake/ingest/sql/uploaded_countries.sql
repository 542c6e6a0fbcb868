-- uses: csv_folder_scan
SELECT fields[1] AS country, fields[2] AS country_iso
FROM csv_folder_scan
WHERE dataset = 'countries' AND file_name = 'countries.csv' AND len(fields) = 2
