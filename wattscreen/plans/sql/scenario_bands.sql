-- uses: scenario_scores
SELECT scenario, scenario_band, count(postcode) AS records,
       100 * records / sum(records) OVER (PARTITION BY scenario) AS records_percent
FROM (SELECT DISTINCT scenario, unnest(['Low', 'Moderate', 'High', 'Critical']) AS scenario_band FROM scenario_scores)
LEFT JOIN scenario_scores USING (scenario, scenario_band)
GROUP BY scenario, scenario_band
