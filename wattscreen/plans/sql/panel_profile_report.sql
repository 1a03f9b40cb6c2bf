-- uses: build_panel
SELECT count(*) AS row_count, count(DISTINCT postcode) AS postcodes, count(DISTINCT outward) AS outward_codes,
       count(DISTINCT sector) AS sectors, min(year) AS min_year, max(year) AS max_year,
       count(*) - count(DISTINCT (postcode, year)) AS duplicate_rows,
       100 * avg((meters IS NULL)::INTEGER) AS missing_meters_percent,
       100 * avg((total_kwh IS NULL)::INTEGER) AS missing_total_kwh_percent,
       100 * avg((mean_kwh IS NULL)::INTEGER) AS missing_mean_kwh_percent
FROM build_panel
