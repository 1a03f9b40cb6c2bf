-- uses: build_forecast_features, postcode_sample
WITH whole AS (
    SELECT imd_decile, count(*) AS full_rows, 100 * full_rows / sum(full_rows) OVER () AS full_percent
    FROM build_forecast_features GROUP BY imd_decile
), sampled AS (
    SELECT imd_decile, count(*) AS sample_rows, 100 * sample_rows / sum(sample_rows) OVER () AS sample_percent
    FROM postcode_sample GROUP BY imd_decile
)
SELECT imd_decile, full_rows, sample_rows, full_percent, sample_percent,
       sample_percent - full_percent AS point_difference
FROM whole JOIN sampled USING (imd_decile)
