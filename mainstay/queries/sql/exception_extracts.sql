-- uses: match_events, same_day_counts, standardize_assets
WITH breaks AS (
    SELECT unnest([if(unmatched_asset, 'unmatched_events', NULL),
          if(event_before_install, 'event_before_install', NULL),
                   if(same_pipe_day_multiple_events, 'same_pipe_same_day_events', NULL)]) AS extract_name,
           source_object_id, event_id AS record_id, related_asset_id AS asset_id, incident_date AS record_date
    FROM match_events JOIN same_day_counts USING (source_object_id)
)
FROM breaks WHERE extract_name IS NOT NULL
UNION ALL
SELECT 'invalid_pipe_size', source_object_id, asset_id, asset_id, installation_date
FROM standardize_assets WHERE invalid_pipe_size
