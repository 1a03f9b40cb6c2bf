-- uses: risk_scores
SELECT row_number() OVER (ORDER BY risk_score DESC, high_priority_warning DESC, postcode)::INTEGER AS position,
       postcode, rgncd, ladcd, imd_decile, actual_kwh, prediction_kwh, lower_90_kwh, prior_total_change_percent,
       anomaly_type, deprivation_points, unexpected_drop_points, previous_decline_points,
       risk_score, risk_band, high_priority_warning, primary_risk_driver, warning_reason
FROM risk_scores
WHERE risk_score IS NOT NULL
QUALIFY position <= 25
