-- The complete feature rows of each fold, before clipping.
-- uses: build_forecast_features
WITH complete AS (
    SELECT * FROM (
        SELECT postcode, target_year, rgncd, ladcd, imd_score, imd_decile,
               COLUMNS('^(log_)?lag._(meters|.*_kwh)$'), COLUMNS('^prior_.*_percent$'),
               lag1_mean_median_ratio, target_total_kwh
        FROM build_forecast_features
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT test_year, if(target_year = test_year, 'test', 'train') AS role, * EXCLUDE (test_year)
FROM (SELECT *, unnest([2022, 2023, 2024]) AS test_year FROM complete)
WHERE target_year <= test_year
