-- uses: delivered_csv_files, ingest_delivered_files
WITH directories AS (
    SELECT delivery_id, records AS entries,
           list_position([lower(h) IN ('pcds', 'postcode', 'pcd') FOR h IN headers], true) AS postcode_at,
           list_position([lower(h) IN ('lsoa11', 'lsoa11cd', 'lsoa') FOR h IN headers], true) AS area_at
    FROM delivered_csv_files
    WHERE contains(file_name, 'onspd')
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY file_path) = 1
), snapshots AS (
    SELECT delivery_id, records,
           [if(h ILIKE '%index of multiple deprivation%', lower(h), '') FOR h IN headers] AS indexed,
           list_position([h ILIKE '%lsoa%' AND h ILIKE '%code%' FOR h IN headers], true) AS code_at,
           list_position([contains(h, 'score') FOR h IN indexed], true) AS score_at,
           list_position([contains(h, 'rank') FOR h IN indexed], true) AS rank_at,
           list_position([contains(h, 'decile') FOR h IN indexed], true) AS decile_at
    FROM delivered_csv_files
    WHERE contains(file_name, 'file') AND contains(file_name, '7')
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY file_path) = 1
), usable AS (
    SELECT * FROM directories JOIN snapshots USING (delivery_id) WHERE COLUMNS('_at$') IS NOT NULL
), entries AS (
    SELECT delivery_id,
           regexp_replace(upper(regexp_replace(line[postcode_at], '[\s\x0B\x85\p{Z}]', '', 'g')),
               '^(.{2,})(.{3})$', '\1 \2') AS postcode,
           nullif(upper(regexp_replace(line[area_at], '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')), '')
               AS lsoa11cd
    FROM (SELECT * EXCLUDE (entries, records), unnest(entries) AS line FROM usable)
), areas AS (
    SELECT delivery_id,
           upper(regexp_replace(line[code_at], '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS lsoa11cd,
           [
               try_cast(regexp_extract(cell,
                   '^[\s\x0B\x85\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\x0B\x85\p{Z}]*$', 1) AS DOUBLE)
               FOR cell IN [line[score_at], line[rank_at], line[decile_at]]
           ] AS numbers
    FROM (SELECT * EXCLUDE (entries, records), unnest(records) AS line FROM usable)
)
SELECT p.*, e.lsoa11cd,
       if(isfinite(numbers[1]), numbers[1], NULL) AS imd_score,
       if(numbers[2] = floor(numbers[2]), try_cast(numbers[2] AS INTEGER), NULL) AS imd_rank,
       if(numbers[3] = floor(numbers[3]), try_cast(numbers[3] AS INTEGER), NULL) AS imd_decile
FROM ingest_delivered_files p
LEFT JOIN entries e ON e.delivery_id = p.delivery_id AND e.postcode = p.postcode
LEFT JOIN areas a ON a.delivery_id = e.delivery_id AND a.lsoa11cd = e.lsoa11cd
