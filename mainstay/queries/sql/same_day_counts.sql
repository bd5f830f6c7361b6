-- uses: standardize_events
WITH scoped AS (
    SELECT *, incident_date::DATE AS incident_day, related_asset_id IS NOT NULL AND incident_date IS NOT NULL AS placed,
           placed AND asset_type = 'MAIN' AND break_status = 'REPAIR COMPLETED' AS eligible
    FROM standardize_events
)
SELECT source_object_id, incident_day,
       if(placed, count(DISTINCT event_id) OVER (PARTITION BY related_asset_id, incident_day), 0)
           AS same_pipe_day_event_count,
       same_pipe_day_event_count > 1 AS same_pipe_day_multiple_events,
       if(eligible, count(DISTINCT event_id) OVER (PARTITION BY related_asset_id, incident_day, eligible), 0)
           AS eligible_same_pipe_day_event_count,
       eligible_same_pipe_day_event_count > 1 AS eligible_same_pipe_day_multiple_events
FROM scoped
