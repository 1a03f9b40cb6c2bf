-- uses: prepare_deprivation
SELECT imd_decile, count(*) AS lookup_rows, count(DISTINCT lsoa11cd) AS lsoas,
       count(DISTINCT ladcd) AS local_authorities, min(imd_score) AS min_score, max(imd_score) AS max_score
FROM prepare_deprivation
GROUP BY imd_decile
