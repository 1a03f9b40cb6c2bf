-- uses: build_panel
SELECT row_number() OVER (ORDER BY total_kwh DESC, postcode, meters, mean_kwh, median_kwh, outward)::INTEGER
           AS position,
       *
FROM build_panel
WHERE year = (SELECT max(year) FROM build_panel) AND total_kwh IS NOT NULL
QUALIFY position <= 20
