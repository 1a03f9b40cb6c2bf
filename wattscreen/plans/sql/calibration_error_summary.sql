-- uses: calibration_errors
SELECT measure, count(*) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (UNPIVOT calibration_errors ON COLUMNS(*) INTO NAME measure VALUE x)
GROUP BY measure
