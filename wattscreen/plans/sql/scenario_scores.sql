-- uses: risk_scores
WITH weighted AS (
    SELECT *, unnest([
        {scenario: 'Equal weights', a: 1 / 3, b: 1 / 3, c: 1 / 3},
        {scenario: 'Deprivation emphasis', a: 0.5, b: 0.25, c: 0.25},
        {scenario: 'Unexpected-drop emphasis', a: 0.25, b: 0.5, c: 0.25},
        {scenario: 'Previous-trend emphasis', a: 0.25, b: 0.25, c: 0.5}
    ], recursive := true)
    FROM risk_scores
    WHERE risk_score IS NOT NULL
)
SELECT scenario, postcode,
       least(100 * (a * deprivation_component + b * drop_component + c * previous_decline_component), 100)
           AS scenario_score,
       CASE WHEN scenario_score < 25 THEN 'Low' WHEN scenario_score < 50 THEN 'Moderate'
            WHEN scenario_score < 75 THEN 'High' ELSE 'Critical' END AS scenario_band,
       high_priority_warning
FROM weighted
