-- uses: attach_deprivation
WITH undisputed AS (
    SELECT * FROM (SELECT DISTINCT * FROM attach_deprivation)
    QUALIFY count(*) OVER (PARTITION BY postcode, year) = 1
)
SELECT postcode, year, outward, sector, meters, total_kwh, mean_kwh, median_kwh,
       coalesce(imd_decile, 5) AS imd_decile,
       lag(total_kwh, 1) OVER years AS lag1_total,
       lag(total_kwh, 2) OVER years AS lag2_total,
       total_kwh - lag1_total AS yoy_total
FROM undisputed
WINDOW years AS (PARTITION BY postcode ORDER BY year)
QUALIFY yoy_total IS NOT NULL
