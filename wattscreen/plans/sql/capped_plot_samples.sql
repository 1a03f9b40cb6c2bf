-- uses: build_panel
WITH candidates AS (
    SELECT 'consistency' AS sample_name, 10 AS per_mille, 50000 AS cap,
           ('0x' || md5(postcode)[:15])::BIGINT AS draw, *
    FROM build_panel WHERE meters > 0 AND total_kwh > 0 AND mean_kwh > 0
    UNION ALL
    SELECT 'distribution', 30, 200000, ('0x' || md5(postcode || year)[:15])::BIGINT, *
    FROM build_panel WHERE mean_kwh > 0
)
SELECT sample_name, postcode, year, meters, total_kwh, mean_kwh,
       meters * mean_kwh AS calculated_total_kwh, log10(mean_kwh) AS log10_mean_kwh
FROM candidates
WHERE draw % 1000 < per_mille
QUALIFY row_number() OVER (PARTITION BY sample_name ORDER BY draw, postcode, year, meters, total_kwh, mean_kwh) <= cap
