-- uses: build_forecast_features
SELECT postcode, target_year, imd_decile, target_total_kwh AS actual_kwh, baseline_prediction_kwh AS prediction_kwh,
       greatest(0, prediction_kwh - 0.274257e0 * greatest(prediction_kwh, 1)) AS lower_90_kwh,
       prediction_kwh + 0.274257e0 * greatest(prediction_kwh, 1) AS upper_90_kwh,
       CASE WHEN actual_kwh < lower_90_kwh THEN 'Drop anomaly'
            WHEN actual_kwh > upper_90_kwh THEN 'Spike anomaly'
            ELSE 'Within expected range' END AS anomaly_type,
       if(imd_decile IS NULL, NULL, least(100, 100 / 3 * (
           least(greatest((10 - imd_decile) / 9, 0), 1)
           + least(greatest(lower_90_kwh - actual_kwh, 0) / greatest(prediction_kwh, 1) / 0.264499e0, 1)
           + least(greatest(-prior_total_change_percent, 0) / 29.775560e0, 1)
       ))) AS risk_score,
       CASE WHEN risk_score < 25 THEN 'Low' WHEN risk_score < 50 THEN 'Moderate'
            WHEN risk_score < 75 THEN 'High' WHEN risk_score >= 75 THEN 'Critical' END AS risk_band,
       coalesce(anomaly_type = 'Drop anomaly' AND imd_decile <= 3, false) AS high_priority_warning
FROM build_forecast_features
