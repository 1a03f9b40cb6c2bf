-- uses: scenario_scores
WITH ranks AS (
    SELECT scenario, postcode,
           rank() OVER (PARTITION BY scenario ORDER BY scenario_score)
               + (count(*) OVER (PARTITION BY scenario, scenario_score) - 1) / 2 AS place
    FROM scenario_scores
)
SELECT a.scenario AS scenario_a, b.scenario AS scenario_b, count(*) AS postcodes, corr(a.place, b.place) AS spearman
FROM ranks a JOIN ranks b USING (postcode)
GROUP BY ALL
