-- uses: build_england_panel, build_forecast_features
WITH linked AS (
    SELECT 'build_england_panel' AS table_name, year, postcode, lsoa11cd, ladcd, rgncd FROM build_england_panel
    UNION ALL
    SELECT 'build_forecast_features', target_year, postcode, lsoa11cd, ladcd, rgncd FROM build_forecast_features
)
SELECT table_name, count(*) AS row_count, count(DISTINCT postcode) AS postcodes, count(DISTINCT lsoa11cd) AS lsoas,
       count(DISTINCT ladcd) AS local_authorities, count(DISTINCT rgncd) AS regions,
       min(year) AS min_year, max(year) AS max_year
FROM linked
GROUP BY table_name
