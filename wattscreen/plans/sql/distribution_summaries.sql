-- uses: build_panel, build_forecast_features
WITH measured(measure, x) AS (
    SELECT 'mean_kwh', mean_kwh FROM build_panel WHERE mean_kwh > 0
    UNION ALL SELECT 'prior_total_change_percent', prior_total_change_percent FROM build_forecast_features
    UNION ALL SELECT 'prior_meter_change_percent', prior_meter_change_percent FROM build_forecast_features
)
SELECT measure, count(x) AS value_count, min(x) AS minimum,
       quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
       max(x) AS maximum, avg(x) AS mean, stddev_samp(x) AS stddev
FROM measured
GROUP BY measure
