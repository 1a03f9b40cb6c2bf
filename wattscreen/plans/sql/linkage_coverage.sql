-- uses: prepare_directory, prepare_deprivation
SELECT count(*) AS england_rows, count(i.lsoa11cd) AS matched_rows, england_rows - matched_rows AS unmatched_rows,
       count(DISTINCT d.lsoa11cd) FILTER (i.lsoa11cd IS NULL) AS unmatched_lsoas,
       100 * matched_rows / nullif(england_rows, 0) AS linkage_percent
FROM prepare_directory d
LEFT JOIN prepare_deprivation i ON i.lsoa11cd = d.lsoa11cd
WHERE d.in_england
