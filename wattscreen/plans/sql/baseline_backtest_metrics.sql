-- uses: build_forecast_features
SELECT coalesce(target_year::VARCHAR, 'Overall') AS test_year, count(*) AS test_rows,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) ** 2)) AS rmse,
       100 * avg(abs(y - p) / abs(y)) AS mape_percent,
       100 * avg(2 * abs(y - p) / (abs(y) + abs(p))) AS smape_percent,
       1 - avg((y - p) ** 2) / nullif(var_pop(y), 0) AS r2
FROM (SELECT target_year, target_total_kwh AS y, baseline_prediction_kwh AS p FROM build_forecast_features)
WHERE target_year >= 2022
GROUP BY ROLLUP (target_year)
