-- uses: build_panel
WITH positive AS (
    SELECT mean_kwh FROM build_panel WHERE mean_kwh > 0
), measured(histogram, bins, x) AS (
    SELECT 'mean_kwh', 50, mean_kwh FROM positive
    WHERE mean_kwh <= (SELECT quantile_cont(mean_kwh, 0.99) FROM positive)
    UNION ALL SELECT 'log10_mean_kwh', 50, log10(mean_kwh) FROM positive
    UNION ALL SELECT 'meters', 60, meters FROM build_panel WHERE meters IS NOT NULL
), ranges AS (
    SELECT histogram, min(x) AS lo, max(x) AS hi, if(lo = hi, 1, max(bins)) AS parts FROM measured GROUP BY histogram
), counts AS (
    SELECT histogram, if(x = hi, parts, 1 + floor((x - lo) * parts / (hi - lo))) AS bin, count(*) AS filled
    FROM measured JOIN ranges USING (histogram)
    GROUP BY ALL
)
SELECT histogram, bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / parts AS bin_lower,
       lo + bin * (hi - lo) / parts AS bin_upper, coalesce(filled, 0) AS value_count
FROM (SELECT *, unnest(generate_series(1, parts)) AS bin FROM ranges)
LEFT JOIN counts USING (histogram, bin)
