-- uses: build_panel, prepare_directory, prepare_deprivation, build_england_panel, build_forecast_features
WITH keys(table_name, is_null, size, versions) AS (
    SELECT 'build_panel', false, count(*), count(DISTINCT t) FROM build_panel t GROUP BY postcode, year
    UNION ALL
    SELECT 'prepare_directory', false, count(*), count(DISTINCT t) FROM prepare_directory t GROUP BY postcode
    UNION ALL
    SELECT 'prepare_deprivation', lsoa11cd IS NULL, count(*), count(DISTINCT t)
    FROM prepare_deprivation t GROUP BY lsoa11cd
    UNION ALL
    SELECT 'build_england_panel', false, count(*), count(DISTINCT t)
    FROM build_england_panel t GROUP BY postcode, year
    UNION ALL
    SELECT 'build_forecast_features', false, count(*), count(DISTINCT t)
    FROM build_forecast_features t GROUP BY postcode, target_year
)
SELECT table_name, sum(size)::BIGINT AS row_count, sum(if(is_null, size, 0))::BIGINT AS null_key_rows,
       count(*) FILTER (NOT is_null) AS distinct_keys,
       count(*) FILTER (NOT is_null AND size > 1) AS repeated_keys,
       sum(if(is_null, 0, size - 1))::BIGINT AS surplus_rows,
       count(*) FILTER (NOT is_null AND versions > 1) AS conflicting_keys
FROM keys
GROUP BY table_name
