-- uses: risk_dataset_build, dim_asset, fact_failure, pipe_years
WITH eligible AS (
    FROM fact_failure WHERE asset_type = 'MAIN' AND break_status = 'REPAIR COMPLETED'
), counted (measure) AS (
    SELECT 'assets' FROM dim_asset
    UNION ALL SELECT unnest(['events', 'disposition:' || event_disposition]) FROM fact_failure
    UNION ALL SELECT 'reliable_events' FROM fact_failure WHERE reliable_event
    UNION ALL SELECT 'eligible_main_completed' FROM eligible
    UNION ALL SELECT 'eligible_matched' FROM eligible WHERE asset_id_unique
    UNION ALL SELECT 'eligible_ambiguous' FROM eligible WHERE NOT asset_id_unique
    UNION ALL SELECT 'eligible_unmatched' FROM eligible WHERE matched_asset_id IS NULL
    UNION ALL SELECT 'eligible_event_before_install' FROM eligible WHERE incident_date < matched_installation_date
    UNION ALL SELECT unnest(['feature_rows', if(break_next_12m = 1, 'feature_positives', NULL)])
              FROM pipe_years WHERE path = 'curated' AND split IS NOT NULL
)
SELECT wanted.measure, n AS expected, count(counted.measure) AS actual, actual - expected AS difference,
       if(difference = 0, 'PASS', 'FAIL') AS status
FROM risk_dataset_build wanted LEFT JOIN counted ON wanted.measure = counted.measure
WHERE wanted.measure <> 'issue_rows' GROUP BY 1, 2
