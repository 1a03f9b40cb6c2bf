-- The flagged rows with the raw size of their drop and of their earlier decline.
-- uses: flag_anomalies
SELECT * EXCLUDE (severity),
       greatest(lower_90_kwh - actual_kwh, 0) / greatest(prediction_kwh, 1) AS drop_severity_raw,
       greatest(0 - prior_total_change_percent, 0) AS previous_decline_raw
FROM flag_anomalies
