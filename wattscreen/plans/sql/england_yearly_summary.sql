-- uses: build_england_panel
SELECT year, count(*) AS records, count(DISTINCT postcode) AS postcodes, count(DISTINCT lsoa11cd) AS lsoas,
       sum(meters)::BIGINT AS total_meters, sum(total_kwh) AS total_kwh, avg(mean_kwh) AS average_mean_kwh
FROM build_england_panel
GROUP BY year
