-- uses: chosen_yearly_files
SELECT delivery_id, year, file_path, headers[postcode_at] AS postcode_header, headers[meters_at] AS meters_header,
       headers[total_at] AS total_header, headers[mean_at] AS mean_header, headers[median_at] AS median_header,
       postcode_at IS NOT NULL AS usable
FROM chosen_yearly_files
