-- uses: stage_assets, stage_events
SELECT 'T01' AS test_id, NULL::VARCHAR AS event_id, asset_id, count(*) AS n
FROM stage_assets GROUP BY asset_id HAVING asset_id IS NULL OR count(*) > 1
UNION ALL SELECT 'T02', NULL, asset_id, 1 FROM stage_assets
    WHERE install_date IS NULL OR year(install_date) < 1850 OR install_date > DATE '2026-09-30'
UNION ALL SELECT 'T03', NULL, asset_id, 1 FROM stage_assets WHERE material_group = 'UNKNOWN' AND material <> 'UNKNOWN'
UNION ALL SELECT 'T04', NULL, asset_id, 1 FROM stage_assets WHERE length_m IS NULL OR length_m <= 0
UNION ALL SELECT 'T05', event_id, NULL, count(*) FROM stage_events GROUP BY event_id
    HAVING event_id IS NULL OR count(*) > 1
UNION ALL SELECT 'T06', event_id, related_asset_id, 1 FROM stage_events
    WHERE dq_bad_date OR incident_date > TIMESTAMP '2026-09-30 18:00:00'
UNION ALL SELECT 'T07', event_id, related_asset_id, 1
    FROM stage_events ANTI JOIN stage_assets ON asset_id = related_asset_id WHERE is_valid_break AND asset_still_exists
UNION ALL SELECT 'T09', event_id, related_asset_id, 1 FROM stage_events JOIN stage_assets ON asset_id = related_asset_id
    WHERE is_valid_break AND material_at_break NOT IN ('UNKNOWN', material)
