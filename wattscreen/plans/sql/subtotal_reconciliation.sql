-- uses: standardised_rows
SELECT year, outward, count(*) FILTER (subtotal) AS subtotal_rows, count(*) FILTER (NOT subtotal) AS postcode_rows,
       sum(meters) FILTER (subtotal)::BIGINT AS subtotal_meters,
       sum(meters) FILTER (NOT subtotal)::BIGINT AS postcode_meters,
       subtotal_meters - postcode_meters AS meter_gap,
       sum(total_kwh) FILTER (subtotal) AS subtotal_kwh, sum(total_kwh) FILTER (NOT subtotal) AS postcode_kwh,
       100 * postcode_kwh / nullif(subtotal_kwh, 0) AS kwh_covered_percent
FROM (SELECT *, postcode = 'ALL POSTCODES' AS subtotal FROM standardised_rows)
WHERE postcode <> '' AND outward IS NOT NULL
GROUP BY year, outward
