-- uses: conformal_threshold, flag_anomalies
SELECT (SELECT threshold FROM conformal_threshold) AS threshold, count(*) AS test_rows,
       count(*) FILTER (NOT inside_90_interval) AS rows_outside, avg(inside_90_interval::INTEGER) AS coverage,
       avg(upper_90_kwh - lower_90_kwh) AS mean_width_kwh, median(upper_90_kwh - lower_90_kwh) AS median_width_kwh
FROM flag_anomalies
