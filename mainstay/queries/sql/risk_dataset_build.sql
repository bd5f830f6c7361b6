-- uses: event_funnel, issue_ledger, feature_panel
FROM event_funnel
UNION ALL SELECT 'assets', count(*) FROM water_mains
UNION ALL SELECT 'issue_rows', count(*) FROM issue_ledger
UNION ALL SELECT 'feature_rows', count(*) FROM feature_panel
UNION ALL SELECT 'feature_positives', count(*) FROM feature_panel WHERE break_next_12m = 1
