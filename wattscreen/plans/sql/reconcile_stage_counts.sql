-- uses: build_panel, prepare_directory, build_england_panel, build_forecast_features
WITH stages(stage, year, postcode, lsoa11cd) AS (
    SELECT 'england', year, postcode, lsoa11cd FROM build_england_panel
    UNION ALL SELECT 'raw', file_year, NULL, NULL FROM electricity
    UNION ALL SELECT 'panel', year, postcode, NULL FROM build_panel
    UNION ALL SELECT 'features', target_year, NULL, NULL FROM build_forecast_features
    UNION ALL
    SELECT 'expected', year, postcode, NULL FROM build_panel JOIN prepare_directory USING (postcode) WHERE in_england
)
SELECT coalesce(year::VARCHAR, 'Overall') AS period,
       count(*) FILTER (stage = 'raw') AS raw_rows,
       count(*) FILTER (stage = 'panel') AS panel_rows,
       count(DISTINCT postcode) FILTER (stage = 'panel') AS panel_postcodes,
       count(*) FILTER (stage = 'expected') AS expected_rows,
       count(DISTINCT postcode) FILTER (stage = 'expected') AS expected_postcodes,
       count(*) FILTER (stage = 'england') AS england_rows,
       count(DISTINCT postcode) FILTER (stage = 'england') AS england_postcodes,
       count(DISTINCT lsoa11cd) AS england_lsoas,
       england_rows - expected_rows AS row_difference,
       row_difference = 0 AND england_postcodes = expected_postcodes AS sizes_match,
       count(*) FILTER (stage = 'features') AS feature_rows
FROM stages
GROUP BY ROLLUP (year)
