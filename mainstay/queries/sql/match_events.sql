-- uses: standardize_assets, standardize_events
SELECT e.source_object_id, event_id, related_asset_id, incident_date,
       coalesce(asset_type = 'MAIN' AND break_status = 'REPAIR COMPLETED', false) AS eligible_event,
       a.asset_id IS NOT NULL AS matched_asset,
       coalesce(related_asset_id IN (SELECT asset_id FROM standardize_assets WHERE invalid_primary_key), false)
           AS ambiguous_asset,
       NOT coalesce(related_asset_id IN (SELECT asset_id FROM standardize_assets), false) AS unmatched_asset,
       coalesce(related_asset_id = '0', false) AS placeholder_related_asset_id,
       installation_date AS matched_installation_date,
       coalesce(incident_date < installation_date, false) AS event_before_install,
       CASE WHEN asset_type IS DISTINCT FROM 'MAIN' THEN 'not_main'
            WHEN break_status IS DISTINCT FROM 'REPAIR COMPLETED' THEN 'repair_not_completed'
            WHEN e.invalid_primary_key THEN 'invalid_event_id'
            WHEN incident_date IS NULL THEN 'invalid_event_date'
            WHEN related_asset_id IN (SELECT asset_id FROM standardize_assets WHERE invalid_primary_key)
                THEN 'ambiguous_asset'
            WHEN NOT matched_asset THEN 'unmatched_asset'
            WHEN installation_date IS NULL THEN 'invalid_installation_date'
            WHEN event_before_install THEN 'event_before_install'
            ELSE 'reliable_event' END AS event_disposition,
       coalesce(eligible_event AND NOT e.invalid_primary_key AND incident_date >= installation_date, false)
           AS reliable_event
FROM standardize_events e
LEFT JOIN standardize_assets a ON a.asset_id = related_asset_id AND NOT a.invalid_primary_key
