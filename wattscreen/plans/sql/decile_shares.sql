-- uses: build_england_panel
SELECT imd_decile, count(*) AS records, count(DISTINCT postcode) AS postcodes, count(DISTINCT lsoa11cd) AS lsoas,
       100 * records / sum(records) OVER () AS records_percent
FROM build_england_panel
GROUP BY imd_decile
