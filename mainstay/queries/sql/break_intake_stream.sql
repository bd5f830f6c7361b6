-- uses: match_events
SELECT source_object_id, event_id, related_asset_id, incident_date, event_disposition, reliable_event FROM match_events
