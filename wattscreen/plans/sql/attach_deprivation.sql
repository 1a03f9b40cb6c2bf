-- uses: build_panel, prepare_directory, prepare_deprivation
SELECT p.*, d.lsoa11cd, i.imd_score, i.imd_rank, i.imd_decile
FROM build_panel p
LEFT JOIN prepare_directory d ON d.postcode = p.postcode
LEFT JOIN prepare_deprivation i ON i.lsoa11cd = d.lsoa11cd
