-- uses: risk_scores
SELECT area_level, area_code, count(*) AS records, sum(actual_kwh) AS actual_kwh,
       avg(risk_score) AS average_score, max(risk_score) AS max_score,
       count(*) FILTER (risk_band IN ('High', 'Critical')) AS high_or_critical,
       count(*) FILTER (anomaly_type = 'Drop anomaly') AS drop_anomalies,
       count(*) FILTER (high_priority_warning) AS high_priority_warnings
FROM (SELECT *, 'E92000001' AS country FROM risk_scores)
UNPIVOT INCLUDE NULLS (area_code FOR area_level IN (sector, outward, lsoa11cd, ladcd, rgncd, country))
GROUP BY area_level, area_code
