-- uses: build_forecast_features
WITH cells AS (
    SELECT postcode, target_year, target_total_kwh,
           [*COLUMNS('^(target_total|baseline|imd_score|imd_decile|lag|log_lag|prior_.*_percent)')] AS numbers,
           len(numbers) - list_count(numbers) + 3 - list_count([postcode, rgncd, ladcd]) AS absent
    FROM build_forecast_features
)
SELECT target_year, count(*) AS row_count, sum(absent)::BIGINT AS null_cells,
       count(*) FILTER (absent > 0) AS incomplete_rows,
       sum(len([number FOR number IN numbers IF NOT isfinite(number)]))::BIGINT AS non_finite_cells,
       count(*) FILTER (target_total_kwh <= 0) AS non_positive_targets,
       count(*) - count(DISTINCT postcode) AS duplicate_rows,
       null_cells + non_finite_cells + non_positive_targets + duplicate_rows = 0 AS passed
FROM cells
GROUP BY target_year
