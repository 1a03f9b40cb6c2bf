-- uses: prepare_directory
WITH grouped AS (
    SELECT coalesce(ctrycd, 'MISSING') AS country_code, * FROM prepare_directory
    UNION ALL
    SELECT 'ENGLAND_LOOKUP', * FROM prepare_directory WHERE in_england
)
SELECT country_code, count(*) AS lookup_rows, count(*) FILTER (lsoa11cd IS NULL) AS missing_lsoa_rows,
       count(DISTINCT postcode) AS postcodes, count(DISTINCT lsoa11cd) AS lsoas,
       count(DISTINCT ladcd) AS local_authorities, count(DISTINCT rgncd) AS regions
FROM grouped
GROUP BY country_code
