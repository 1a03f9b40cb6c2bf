-- The baseline's errors in the two calibration years.
-- uses: build_forecast_features
SELECT abs(target_total_kwh - baseline_prediction_kwh) AS absolute_error_kwh,
       absolute_error_kwh / greatest(baseline_prediction_kwh, 1) AS relative_error
FROM build_forecast_features
WHERE target_year IN (2022, 2023)
