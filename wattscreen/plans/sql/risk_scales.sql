-- uses: risk_indicators
SELECT count(*) FILTER (drop_severity_raw > 0) AS drop_rows,
       quantile_cont(drop_severity_raw, 0.95) FILTER (drop_severity_raw > 0) AS drop_scale,
       count(*) FILTER (previous_decline_raw > 0) AS decline_rows,
       quantile_cont(previous_decline_raw, 0.95) FILTER (previous_decline_raw > 0) AS decline_scale
FROM risk_indicators
