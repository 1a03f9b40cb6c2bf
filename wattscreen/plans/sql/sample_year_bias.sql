-- uses: build_forecast_features, postcode_sample
SELECT target_year, count(*) AS full_rows, count(s.target_total_kwh) AS sample_rows,
       100 * sample_rows / full_rows AS sampled_percent,
       avg(f.target_total_kwh) AS full_average_kwh, avg(s.target_total_kwh) AS sample_average_kwh,
       100 * (sample_average_kwh - full_average_kwh) / full_average_kwh AS average_difference_percent,
       median(f.target_total_kwh) AS full_median_kwh, median(s.target_total_kwh) AS sample_median_kwh,
       100 * (sample_median_kwh - full_median_kwh) / full_median_kwh AS median_difference_percent
FROM build_forecast_features f LEFT JOIN postcode_sample s USING (postcode, target_year)
GROUP BY target_year
HAVING sample_rows > 0
