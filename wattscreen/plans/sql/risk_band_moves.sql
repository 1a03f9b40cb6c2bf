-- uses: score_years_frozen
SELECT later.target_year, earlier.risk_band AS previous_band, later.risk_band, count(*) AS postcodes,
       avg(later.risk_score - earlier.risk_score) AS average_score_change,
       count(*) FILTER (later.high_priority_warning AND NOT earlier.high_priority_warning) AS warnings_raised,
       count(*) FILTER (earlier.high_priority_warning AND NOT later.high_priority_warning) AS warnings_lifted,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY later.target_year, earlier.risk_band)
           AS percent_of_previous_band
FROM score_years_frozen later
JOIN score_years_frozen earlier ON earlier.postcode = later.postcode AND earlier.target_year = later.target_year - 1
GROUP BY later.target_year, earlier.risk_band, later.risk_band
