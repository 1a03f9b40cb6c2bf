-- uses: calibration_errors
SELECT 0.9::DOUBLE AS confidence, count(*) OVER () AS calibration_rows,
       row_number() OVER (ORDER BY relative_error) AS threshold_rank, relative_error AS threshold
FROM calibration_errors
QUALIFY threshold_rank = least(calibration_rows, (9 * (calibration_rows + 1) + 9) // 10 + 1)
