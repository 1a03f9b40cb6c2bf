-- uses: scenario_scores
SELECT scenario, count(*) AS records, avg(x) AS mean_score, median(x) AS median_score, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max_score
FROM (SELECT scenario, scenario_score AS x FROM scenario_scores)
GROUP BY scenario
