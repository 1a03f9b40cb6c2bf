-- uses: chosen_yearly_files
WITH fields AS (
    SELECT delivery_id, year,
           upper(trim(regexp_replace(line[postcode_at], '[\s\x0B\x85\p{Z}]+', ' ', 'g'))) AS collapsed,
           [
               try_cast(regexp_extract(cell,
                   '^[\s\x0B\x85\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\x0B\x85\p{Z}]*$', 1) AS DOUBLE)
               FOR cell IN [line[meters_at], line[total_at], line[mean_at], line[median_at]]
           ] AS numbers
    FROM (SELECT * EXCLUDE (records), unnest(records) AS line FROM chosen_yearly_files)
)
SELECT delivery_id, regexp_replace(replace(collapsed, ' ', ''), '^(.{2,})(.{3})$', '\1 \2') AS postcode, year,
       split_part(postcode, ' ', 1) AS outward, regexp_extract(postcode, '^[^ ]*( .)?') AS sector,
       if(numbers[1] = floor(numbers[1]), try_cast(numbers[1] AS BIGINT), NULL) AS meters,
       if(isfinite(numbers[2]), numbers[2], NULL) AS total_kwh,
       if(isfinite(numbers[3]), numbers[3], NULL) AS mean_kwh,
       if(isfinite(numbers[4]), numbers[4], NULL) AS median_kwh
FROM fields
WHERE collapsed NOT IN ('', 'ALL POSTCODES')
