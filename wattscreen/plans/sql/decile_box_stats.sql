-- uses: attach_deprivation
WITH latest AS (
    SELECT imd_decile, year, mean_kwh AS x,
           quantile_cont(mean_kwh, [0.25, 0.5, 0.75]) OVER (PARTITION BY imd_decile) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS lower_fence, q[3] + 1.5 * (q[3] - q[1]) AS upper_fence
    FROM attach_deprivation
    WHERE year = (SELECT max(year) FROM attach_deprivation) AND imd_decile IS NOT NULL AND mean_kwh IS NOT NULL
)
SELECT imd_decile, year, count(*) AS records,
       least(min(x) FILTER (x >= lower_fence), q[1]) AS lower_whisker, q[1] AS q1, q[2] AS median, q[3] AS q3,
       greatest(max(x) FILTER (x <= upper_fence), q[3]) AS upper_whisker,
       count(*) FILTER (x < lower_fence OR x > upper_fence) AS outliers
FROM latest
GROUP BY imd_decile, year, q
