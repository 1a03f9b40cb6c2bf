-- uses: risk_scores
SELECT if(grouping(s.primary_risk_driver) = 1, 'All', s.primary_risk_driver) AS primary_risk_driver,
       count(*) AS records, 100 * count(*) / (SELECT count(*) FROM risk_scores) AS records_percent,
       count(*) FILTER (high_priority_warning) AS high_priority_warnings,
       100 * high_priority_warnings / records AS high_priority_percent
FROM risk_scores s
GROUP BY ROLLUP (s.primary_risk_driver)
