-- uses: positional_lag_features
SELECT postcode, year, outward, total_kwh, yoy_total, imd_decile,
       lag1_total AS prediction_kwh, yoy_total AS residual_kwh,
       if(outward IS NOT NULL AND min(yoy_total) OVER area < max(yoy_total) OVER area,
          (yoy_total - avg(yoy_total) OVER area) / stddev_pop(yoy_total) OVER area, NULL) AS resid_z,
       coalesce(resid_z <= -2.5, false) AS anomaly_drop
FROM positional_lag_features
WHERE meters IS NOT NULL AND mean_kwh IS NOT NULL AND median_kwh IS NOT NULL
WINDOW area AS (PARTITION BY outward)
