-- uses: build_forecast_features
SELECT postcode, imd_decile,
       row_number() OVER (PARTITION BY imd_decile ORDER BY md5('42|' || postcode)[:15], postcode)::INTEGER AS draw,
       target_total_kwh, baseline_prediction_kwh,
       count(*) OVER (PARTITION BY imd_decile) AS available_rows, available_rows < 1000 AS is_short
FROM build_forecast_features
WHERE target_year = 2024 AND imd_decile IS NOT NULL
QUALIFY draw <= 1000
