WITH forms AS (
    SELECT postcode AS raw_postcode, count(*) AS row_count,
           upper(trim(regexp_replace(postcode, '[\s\x0B\x85\p{Z}]+', ' ', 'g'))) AS collapsed,
           regexp_replace(replace(collapsed, ' ', ''), '^(.{2,})(.{3})$', '\1 \2') AS respaced
    FROM electricity
    GROUP BY postcode
)
SELECT raw_postcode, row_count, collapsed,
       nullif(regexp_extract(collapsed, '^[A-Z]{1,2}[0-9][A-Z0-9]? ?[0-9]'), '') AS collapsed_sector,
       respaced, split_part(respaced, ' ', 1) AS respaced_outward,
       regexp_extract(respaced, '^[^ ]*( .)?') AS respaced_sector,
       collapsed = respaced AS forms_agree
FROM forms
WHERE collapsed NOT IN ('', 'ALL POSTCODES')
