-- uses: scenario_scores
WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY scenario_score DESC, postcode)
                  <= ceil(count(*) OVER (PARTITION BY scenario) / 20) AS in_top
    FROM scenario_scores
)
SELECT s.scenario, count(*) FILTER (s.in_top) AS top_count, count(*) FILTER (s.in_top AND e.in_top) AS overlap,
       100 * overlap / top_count AS overlap_percent, overlap / count(*) FILTER (s.in_top OR e.in_top) AS jaccard,
       count(*) FILTER (s.in_top AND s.high_priority_warning) AS warnings_in_top,
       count(*) FILTER (s.high_priority_warning) AS total_warnings,
       100 * warnings_in_top / nullif(total_warnings, 0) AS capture_percent
FROM listed s JOIN listed e ON e.postcode = s.postcode AND e.scenario = 'Equal weights'
GROUP BY s.scenario
