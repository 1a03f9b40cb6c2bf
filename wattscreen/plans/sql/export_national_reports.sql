-- uses: audit_scored_table, anomaly_summary, risk_band_summary, risk_by_decile, risk_by_region
-- uses: rank_local_authorities, top_priority_warnings
WITH sizes(report, row_count, column_count) AS (
    SELECT 'audit_scored_table', count(*), 16 FROM audit_scored_table
    UNION ALL SELECT 'anomaly_summary', count(*), 3 FROM anomaly_summary
    UNION ALL SELECT 'risk_band_summary', count(*), 8 FROM risk_band_summary
    UNION ALL SELECT 'risk_by_decile', count(*), 12 FROM risk_by_decile
    UNION ALL SELECT 'risk_by_region', count(*), 13 FROM risk_by_region
    UNION ALL SELECT 'rank_local_authorities', count(*), 11 FROM rank_local_authorities
    UNION ALL SELECT 'top_priority_warnings', count(*), 21 FROM top_priority_warnings
)
SELECT *, 0::BIGINT AS changed_rows FROM sizes
