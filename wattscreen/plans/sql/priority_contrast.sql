-- uses: scenario_scores
SELECT scenario, count(*) FILTER (flagged) AS priority_records, count(*) FILTER (NOT flagged) AS other_records,
       avg(x) FILTER (flagged) AS priority_average_score, median(x) FILTER (flagged) AS priority_median_score,
       avg(x) FILTER (NOT flagged) AS other_average_score, median(x) FILTER (NOT flagged) AS other_median_score
FROM (SELECT scenario, scenario_score AS x, high_priority_warning AS flagged FROM scenario_scores)
GROUP BY scenario
