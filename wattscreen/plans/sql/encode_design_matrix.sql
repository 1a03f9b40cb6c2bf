-- uses: fold_model_inputs
WITH standardised AS (
    SELECT test_year, role, postcode, target_year, rgncd, ladcd,
           (COLUMNS('^(target_year|(imd_|lag|log_|prior_).*)$')
               - avg(COLUMNS('^(target_year|(imd_|lag|log_|prior_).*)$')) FILTER (role = 'train') OVER fold)
           / coalesce(nullif(
               stddev_pop(COLUMNS('^(target_year|(imd_|lag|log_|prior_).*)$')) FILTER (role = 'train') OVER fold, 0
           ), 1) AS "z_\1"
    FROM fold_model_inputs
    WINDOW fold AS (PARTITION BY test_year)
), regions AS (
    SELECT *, rank() OVER (PARTITION BY test_year ORDER BY rgncd)::INTEGER - 1 AS region_slot
    FROM (SELECT DISTINCT test_year, rgncd FROM fold_model_inputs WHERE role = 'train')
), districts AS (
    SELECT *, rank() OVER (PARTITION BY test_year ORDER BY ladcd)::INTEGER - 1 AS district_slot
    FROM (SELECT DISTINCT test_year, ladcd FROM fold_model_inputs WHERE role = 'train')
), widths AS (
    SELECT test_year, (19 + count(DISTINCT rgncd) + count(DISTINCT ladcd))::INTEGER AS vector_width
    FROM fold_model_inputs WHERE role = 'train' GROUP BY test_year
)
SELECT * EXCLUDE (rgncd, ladcd)
FROM standardised
LEFT JOIN regions USING (test_year, rgncd)
LEFT JOIN districts USING (test_year, ladcd)
JOIN widths USING (test_year)
