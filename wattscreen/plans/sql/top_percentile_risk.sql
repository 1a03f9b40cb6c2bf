-- uses: positional_lag_features, outward_zscores, percentile_risk
SELECT row_number() OVER (ORDER BY risk_percentile DESC, postcode)::INTEGER AS position,
       postcode, year, z.outward, sector, resid_z, yoy_total, imd_decile, risk_percentile
FROM percentile_risk JOIN outward_zscores z USING (postcode, year)
JOIN (SELECT postcode, year, sector FROM positional_lag_features) USING (postcode, year)
WHERE year = (SELECT max(year) FROM percentile_risk) AND risk_percentile IS NOT NULL
QUALIFY position <= 50
