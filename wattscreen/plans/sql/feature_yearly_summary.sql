-- uses: build_forecast_features
SELECT target_year, count(*) AS feature_rows, count(DISTINCT lsoa11cd) AS lsoas,
       avg(target_total_kwh) AS average_target_kwh, median(target_total_kwh) AS median_target_kwh,
       avg(baseline_prediction_kwh) AS average_baseline_kwh
FROM build_forecast_features
GROUP BY target_year
