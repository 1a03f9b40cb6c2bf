-- uses: build_panel, winning_revisions
SELECT * EXCLUDE (is_deleted) FROM winning_revisions WHERE NOT is_deleted
UNION ALL
SELECT *, NULL FROM build_panel ANTI JOIN winning_revisions USING (postcode, year)
