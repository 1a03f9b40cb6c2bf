-- uses: outward_zscores
WITH blended AS (
    SELECT postcode, year, outward,
           -0.6 * resid_z
           - 0.3 * ((yoy_total - avg(yoy_total) OVER ()) / nullif(stddev_pop(yoy_total) OVER (), 0))
           + 0.1 * ((avg(imd_decile) OVER () - imd_decile) / nullif(stddev_pop(imd_decile) OVER (), 0)) AS risk_raw
    FROM outward_zscores
)
SELECT *, if(risk_raw IS NULL, NULL,
    100 * (rank() OVER (ORDER BY risk_raw) + (count(*) OVER (PARTITION BY risk_raw) - 1) / 2) / count(risk_raw) OVER ()
) AS risk_percentile
FROM blended
