-- uses: unclipped_folds
WITH limits AS (
    SELECT test_year,
           quantile_cont(prior_total_change_percent, [0.01, 0.99]) AS total,
           quantile_cont(prior_meter_change_percent, [0.01, 0.99]) AS meter,
           quantile_cont(prior_mean_change_percent, [0.01, 0.99]) AS mean
    FROM unclipped_folds
    WHERE role = 'train'
    GROUP BY test_year
)
SELECT f.* REPLACE (
    least(greatest(prior_total_change_percent, total[1]), total[2]) AS prior_total_change_percent,
    least(greatest(prior_meter_change_percent, meter[1]), meter[2]) AS prior_meter_change_percent,
    least(greatest(prior_mean_change_percent, mean[1]), mean[2]) AS prior_mean_change_percent
)
FROM unclipped_folds f JOIN limits USING (test_year)
