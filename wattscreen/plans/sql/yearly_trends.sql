-- uses: build_panel
WITH years AS (
    SELECT year, count(*) AS records, count(DISTINCT postcode) AS postcodes, sum(meters)::BIGINT AS total_meters,
           sum(total_kwh) AS total_kwh, avg(mean_kwh) AS average_mean_kwh, median(mean_kwh) AS median_mean_kwh,
           avg(median_kwh) AS average_median_kwh
    FROM build_panel
    GROUP BY year
)
SELECT y.*, y.average_mean_kwh - e.average_mean_kwh AS mean_kwh_change,
       100 * mean_kwh_change / nullif(e.average_mean_kwh, 0) AS mean_kwh_change_percent,
       100 * (y.total_kwh - e.total_kwh) / nullif(e.total_kwh, 0) AS total_kwh_change_percent,
       100e0 * (y.total_meters - e.total_meters) / nullif(e.total_meters, 0) AS meter_change_percent
FROM years y ASOF LEFT JOIN years e ON y.year > e.year
