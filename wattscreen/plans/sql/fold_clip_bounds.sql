-- uses: unclipped_folds
WITH changes AS (
    UNPIVOT (SELECT test_year, role, COLUMNS('^prior_') FROM unclipped_folds)
    ON COLUMNS('^prior_') INTO NAME feature VALUE x
), limits AS (
    SELECT test_year, feature, count(*) AS train_rows,
           quantile_cont(x, 0.01) AS lower_bound, quantile_cont(x, 0.99) AS upper_bound
    FROM changes
    WHERE role = 'train'
    GROUP BY ALL
)
SELECT test_year, feature, train_rows, count(*) AS test_rows, lower_bound, upper_bound,
       count(*) FILTER (x < lower_bound - 1e-9) AS test_rows_below,
       count(*) FILTER (x > upper_bound + 1e-9) AS test_rows_above
FROM changes JOIN limits USING (test_year, feature)
WHERE role = 'test'
GROUP BY ALL
