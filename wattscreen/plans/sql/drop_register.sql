-- uses: outward_zscores
SELECT year, postcode, outward, resid_z, residual_kwh, prediction_kwh, total_kwh, imd_decile
FROM outward_zscores
WHERE anomaly_drop
