-- uses: stage_events, dim_asset
WITH register AS (
    SELECT DISTINCT asset_id, asset_id_unique, if(asset_id_unique, installation_date, NULL) AS installed FROM dim_asset
)
SELECT source_object_id, event_id, related_asset_id, incident_date, asset_type, break_status, material_at_break,
       estimated_repair_hours, estimated_units_impacted, break_nature, break_cause, street, x, y,
       nullif(count(event_id) OVER (PARTITION BY event_id), 0) AS event_id_count,
       asset_id AS matched_asset_id, asset_id_unique, installed AS matched_installation_date,
       CASE WHEN dq_is_service_break THEN 'not_main'
            WHEN dq_not_completed THEN 'repair_not_completed'
            WHEN event_id_count IS DISTINCT FROM 1 THEN 'invalid_event_id'
            WHEN dq_bad_date THEN 'invalid_event_date'
            WHEN NOT asset_id_unique THEN 'ambiguous_asset'
            WHEN asset_id IS NULL THEN 'unmatched_asset'
            WHEN installed IS NULL THEN 'invalid_installation_date'
            WHEN incident_date < installed THEN 'event_before_install'
            ELSE 'reliable_event' END AS event_disposition,
       event_disposition = 'reliable_event' AS reliable_event
FROM stage_events LEFT JOIN register ON asset_id = related_asset_id
