-- uses: score_years_frozen
SELECT postcode, min(target_year) AS since_year, count(*) AS years_in_a_row, avg(risk_score) AS average_score,
       arg_max(risk_score, target_year) AS latest_score,
       count(*) FILTER (high_priority_warning) AS high_priority_warnings
FROM score_years_frozen own
WHERE 2024 - target_year + 1 = (
    SELECT count(*) FROM score_years_frozen since
    WHERE since.postcode = own.postcode AND since.target_year >= own.target_year AND since.risk_score >= 50
)
GROUP BY postcode
HAVING count(*) >= 2
