-- uses: build_panel
SELECT year, outward, sum(total_kwh) AS total_kwh, sum(meters)::BIGINT AS total_meters,
       avg(mean_kwh) AS average_mean_kwh, count(DISTINCT postcode) AS postcodes
FROM build_panel
GROUP BY year, outward
