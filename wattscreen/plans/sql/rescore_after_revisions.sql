-- uses: merge_revisions, prepare_directory, prepare_deprivation, score_years_frozen
WITH undisputed AS (
    SELECT * FROM (
        SELECT DISTINCT p.* EXCLUDE (revision_id), d.rgncd, i.*
        FROM merge_revisions p
        JOIN prepare_directory d ON d.postcode = p.postcode AND d.in_england
        JOIN prepare_deprivation i ON i.lsoa11cd = d.lsoa11cd
    )
    QUALIFY count(*) OVER (PARTITION BY postcode, year) = 1
), history AS (
    SELECT * FROM undisputed WHERE meters > 0 AND total_kwh > 0 AND mean_kwh > 0 AND median_kwh > 0
), rescored AS (
    SELECT t.postcode, t.year AS target_year, greatest(a.total_kwh, 1) AS scale,
           greatest(0, a.total_kwh - 0.274257e0 * scale) - t.total_kwh AS shortfall,
           CASE WHEN shortfall > 0 THEN 'Drop anomaly'
                WHEN t.total_kwh > a.total_kwh + 0.274257e0 * scale THEN 'Spike anomaly'
                ELSE 'Within expected range' END AS anomaly_type,
           if(t.imd_decile IS NULL, NULL, least(100, 100 / 3 * (
               least(greatest((10 - t.imd_decile) / 9, 0), 1)
               + least(greatest(shortfall, 0) / scale / 0.264499e0, 1)
               + least(greatest(100 * (b.total_kwh - a.total_kwh) / b.total_kwh, 0) / 29.775560e0, 1)
           ))) AS risk_score,
           CASE WHEN risk_score < 25 THEN 'Low' WHEN risk_score < 50 THEN 'Moderate'
                WHEN risk_score < 75 THEN 'High' WHEN risk_score >= 75 THEN 'Critical' END AS risk_band,
           coalesce(shortfall > 0 AND t.imd_decile <= 3, false) AS high_priority_warning
    FROM undisputed t
    JOIN history a ON a.postcode = t.postcode AND a.year = t.year - 1
    JOIN history b ON b.postcode = t.postcode AND b.year = t.year - 2
    WHERE t.year BETWEEN 2021 AND 2024 AND t.total_kwh > 0
)
SELECT postcode, target_year,
       CASE WHEN o.anomaly_type IS NULL THEN 'added' WHEN n.anomaly_type IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.anomaly_type AS old_anomaly_type, n.anomaly_type AS new_anomaly_type,
       o.risk_score AS old_score, n.risk_score AS new_score, o.risk_band AS old_band, n.risk_band AS new_band,
       o.high_priority_warning AS old_warning, n.high_priority_warning AS new_warning
FROM score_years_frozen o FULL JOIN rescored n USING (postcode, target_year)
WHERE o.anomaly_type IS DISTINCT FROM n.anomaly_type
   OR o.risk_band IS DISTINCT FROM n.risk_band
   OR o.high_priority_warning IS DISTINCT FROM n.high_priority_warning
