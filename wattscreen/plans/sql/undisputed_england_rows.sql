-- The England panel with equal rows counted once, less the postcode-years that still have several.
-- uses: build_england_panel
SELECT * FROM (SELECT DISTINCT * FROM build_england_panel)
QUALIFY count(*) OVER (PARTITION BY postcode, year) = 1
