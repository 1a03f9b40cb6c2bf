-- The file of each delivery and year, with the position of each field among its headers.
-- uses: delivered_csv_files
WITH chosen AS (
    SELECT *, [
        regexp_replace(trim(regexp_replace(lower(header), '[\s\x0B\x85\p{Z}]+', ' ', 'g')), '[^a-z0-9() ]', '', 'g')
        FOR header IN headers
    ] AS plain
    FROM (SELECT *, unnest(range(2019, 2025))::INTEGER AS year FROM delivered_csv_files)
    WHERE contains(file_name, 'electricity') AND contains(file_name, year::VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY delivery_id, year ORDER BY file_path) = 1
)
SELECT delivery_id, year, file_path, headers, records,
       list_position([contains(h, 'postcode') FOR h IN plain], true) AS postcode_at,
       coalesce(list_position([contains(h, 'meter') AND contains(h, 'num') FOR h IN plain], true),
                list_position(plain, 'meters')) AS meters_at,
       list_position([regexp_matches(h, 'kw ?h') AND regexp_matches(h, 'consumption|total')
                      AND NOT regexp_matches(h, 'mean|median') FOR h IN plain], true) AS total_at,
       list_position([contains(h, 'mean') AND regexp_matches(h, 'kw ?h|consumption') FOR h IN plain], true) AS mean_at,
       list_position([contains(h, 'median') AND regexp_matches(h, 'kw ?h|consumption') FOR h IN plain], true)
           AS median_at
FROM chosen
