-- uses: risk_indicators, risk_scales
WITH scored AS (
    SELECT * EXCLUDE (drop_severity_raw, previous_decline_raw),
           if(imd_decile IS NULL, NULL, least(greatest((10 - imd_decile) / 9, 0), 1)) AS deprivation_component,
           drop_severity_raw, least(drop_severity_raw / scales.drop_scale, 1) AS drop_component,
           previous_decline_raw, least(previous_decline_raw / scales.decline_scale, 1) AS previous_decline_component,
           100 / 3 * deprivation_component AS deprivation_points,
           100 / 3 * drop_component AS unexpected_drop_points,
           100 / 3 * previous_decline_component AS previous_decline_points,
           if(imd_decile IS NULL, NULL,
              least(deprivation_points + unexpected_drop_points + previous_decline_points, 100)) AS risk_score,
           list_reverse_sort([deprivation_points, unexpected_drop_points, previous_decline_points]) AS best
    FROM (SELECT *, (SELECT fitted FROM risk_scales fitted) AS scales FROM risk_indicators)
)
SELECT * EXCLUDE (scales, best),
       CASE WHEN risk_score < 25 THEN 'Low' WHEN risk_score < 50 THEN 'Moderate'
            WHEN risk_score < 75 THEN 'High' WHEN risk_score >= 75 THEN 'Critical' END AS risk_band,
       coalesce(anomaly_type = 'Drop anomaly' AND imd_decile <= 3, false) AS high_priority_warning,
       CASE WHEN imd_decile IS NULL THEN NULL
            WHEN best[1] <= 1e-12 THEN 'No active driver'
            WHEN best[1] - best[2] <= 1e-9 THEN 'Multiple equal drivers'
            WHEN best[1] = deprivation_points THEN 'Deprivation vulnerability'
            WHEN best[1] = unexpected_drop_points THEN 'Unexpected consumption drop'
            ELSE 'Previous downward trend' END AS primary_risk_driver,
       CASE WHEN high_priority_warning THEN 'Unexpected consumption drop and high deprivation'
            WHEN anomaly_type = 'Drop anomaly' THEN 'Unexpected consumption drop'
            WHEN imd_decile <= 3 THEN 'High deprivation vulnerability'
            ELSE 'No primary warning rule triggered' END AS warning_reason
FROM scored
