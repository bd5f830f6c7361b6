-- uses: match_events
SELECT source_object_id, event_id, related_asset_id AS asset_id, incident_date
FROM match_events WHERE reliable_event AND incident_date = date_trunc('year', incident_date)
