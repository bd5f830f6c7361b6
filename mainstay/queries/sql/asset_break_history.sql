-- uses: fact_failure
SELECT event_id, matched_asset_id AS asset_id, incident_date, break_nature, break_cause, estimated_repair_hours,
       row_number() OVER (PARTITION BY matched_asset_id ORDER BY incident_date DESC, event_id) AS recency_rank,
       count(*) OVER (PARTITION BY matched_asset_id) AS recorded_breaks
FROM fact_failure WHERE reliable_event
