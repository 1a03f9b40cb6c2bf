-- uses: flag_anomalies
SELECT imd_decile, count(*) AS records, avg(inside_90_interval::INTEGER) AS coverage,
       avg(actual_kwh) AS average_actual_kwh, avg(prediction_kwh) AS average_prediction_kwh,
       count(*) FILTER (anomaly_type = 'Drop anomaly') AS drop_anomalies,
       count(*) FILTER (anomaly_type = 'Spike anomaly') AS spike_anomalies,
       100 * drop_anomalies / records AS drop_percent, 100 * spike_anomalies / records AS spike_percent
FROM flag_anomalies
WHERE imd_decile IS NOT NULL
GROUP BY imd_decile
