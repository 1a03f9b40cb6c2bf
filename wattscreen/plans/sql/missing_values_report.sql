-- uses: build_panel, build_england_panel, build_forecast_features
WITH cells AS (
    SELECT 'build_panel' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM build_panel) ON COLUMNS(*))
    UNION ALL
    SELECT 'build_england_panel', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM build_england_panel) ON COLUMNS(*))
    UNION ALL
    SELECT 'build_forecast_features', *
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM build_forecast_features) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, count(*) AS row_count, count(*) FILTER (value) AS missing_values,
       100 * missing_values / row_count AS missing_percent
FROM cells
GROUP BY table_name, name
