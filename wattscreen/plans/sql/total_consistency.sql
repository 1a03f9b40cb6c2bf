-- uses: build_panel
WITH gaps AS (
    SELECT total_kwh, meters * mean_kwh AS calculated, abs(calculated - total_kwh) AS gap,
           100 * gap / total_kwh AS gap_percent
    FROM build_panel
    WHERE meters > 0 AND total_kwh > 0 AND mean_kwh IS NOT NULL
)
SELECT count(*) AS checked_rows, corr(total_kwh, calculated) AS correlation,
       avg(gap) AS mean_gap_kwh, median(gap) AS median_gap_kwh, quantile_cont(gap, 0.95) AS p95_gap_kwh,
       max(gap) AS max_gap_kwh,
       avg(gap_percent) AS mean_gap_percent, quantile_cont(gap_percent, 0.95) AS p95_gap_percent,
       100 * avg((gap_percent <= 0.01)::INTEGER) AS within_limit_percent
FROM gaps
