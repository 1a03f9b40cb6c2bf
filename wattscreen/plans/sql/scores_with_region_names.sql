-- uses: risk_scores
SELECT s.*, coalesce(name, 'Unknown') AS region_name
FROM risk_scores s
LEFT JOIN (
    -- The official codes of the nine English regions.
    VALUES ('E12000001', 'North East'), ('E12000002', 'North West'), ('E12000003', 'Yorkshire and The Humber'),
           ('E12000004', 'East Midlands'), ('E12000005', 'West Midlands'), ('E12000006', 'East of England'),
           ('E12000007', 'London'), ('E12000008', 'South East'), ('E12000009', 'South West')
) regions(rgncd, name) USING (rgncd)
