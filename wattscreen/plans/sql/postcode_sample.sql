-- uses: build_forecast_features
SELECT postcode, target_year, rgncd, ladcd, imd_decile, target_total_kwh, baseline_prediction_kwh,
       draw % 100 = 0 AS in_one_percent
FROM (SELECT *, ('0x' || md5(postcode)[:15])::BIGINT AS draw FROM build_forecast_features)
WHERE draw % 20 = 0
