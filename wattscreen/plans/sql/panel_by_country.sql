-- uses: build_panel, prepare_directory
SELECT coalesce(ctrycd, 'UNMATCHED') AS country_code,
       CASE country_code
           WHEN 'E92000001' THEN 'England' WHEN 'S92000003' THEN 'Scotland' WHEN 'W92000004' THEN 'Wales'
           WHEN 'N92000002' THEN 'Northern Ireland' WHEN 'UNMATCHED' THEN 'Unmatched' ELSE 'Other'
       END AS country_name,
       count(*) AS panel_rows, count(DISTINCT postcode) AS postcodes,
       row_number() OVER (ORDER BY panel_rows DESC, country_code)::INTEGER AS position
FROM build_panel LEFT JOIN prepare_directory USING (postcode)
GROUP BY country_code
