-- Every consumption row in the panel's columns, subtotals and blank postcodes included.
WITH parsed AS (
    SELECT upper(trim(regexp_replace(postcode, '[\s\x0B\x85\p{Z}]+', ' ', 'g'))) AS postcode,
           file_year,
           regexp_replace(outcode, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS outcode,
           try_cast(regexp_extract(COLUMNS('num_meters|_cons_kwh'),
               '^[\s\x0B\x85\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\x0B\x85\p{Z}]*$', 1) AS DOUBLE)
    FROM electricity
)
SELECT postcode,
       file_year AS year,
       nullif(upper(outcode), '') AS outward,
       nullif(regexp_extract(postcode, '^[A-Z]{1,2}[0-9][A-Z0-9]? ?[0-9]'), '') AS sector,
       if(num_meters = floor(num_meters), try_cast(num_meters AS BIGINT), NULL) AS meters,
       if(isfinite(total_cons_kwh), total_cons_kwh, NULL) AS total_kwh,
       if(isfinite(mean_cons_kwh), mean_cons_kwh, NULL) AS mean_kwh,
       if(isfinite(median_cons_kwh), median_cons_kwh, NULL) AS median_kwh
FROM parsed
