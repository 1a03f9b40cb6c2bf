-- uses: build_forecast_features, conformal_threshold
SELECT postcode, target_year, outward, sector, lsoa11cd, ladcd, local_authority_name, rgncd,
       imd_score, imd_rank, imd_decile,
       target_total_kwh AS actual_kwh, baseline_prediction_kwh, baseline_prediction_kwh AS prediction_kwh,
       greatest(0, prediction_kwh - margin * greatest(prediction_kwh, 1)) AS lower_90_kwh,
       prediction_kwh + margin * greatest(prediction_kwh, 1) AS upper_90_kwh,
       actual_kwh BETWEEN lower_90_kwh AND upper_90_kwh AS inside_90_interval,
       actual_kwh - prediction_kwh AS residual_kwh,
       CASE WHEN actual_kwh < lower_90_kwh THEN 'Drop anomaly'
            WHEN actual_kwh > upper_90_kwh THEN 'Spike anomaly'
            ELSE 'Within expected range' END AS anomaly_type,
       prior_total_change_percent, prior_meter_change_percent, prior_mean_change_percent,
       greatest(0, lower_90_kwh - actual_kwh, actual_kwh - upper_90_kwh) / greatest(prediction_kwh, 1) AS severity
FROM (SELECT *, (SELECT threshold FROM conformal_threshold) AS margin FROM build_forecast_features)
WHERE target_year = 2024
