-- uses: standardize_events, match_events
WITH dates AS (
    SELECT unnest(['event_before_install', 'status_before_incident', 'service_before_incident',
                   'update_before_incident']) AS anomaly,
           source_object_id, e.event_id, e.related_asset_id, e.incident_date,
           unnest([matched_installation_date, status_updated_date, normal_service_date, update_date]) AS other_date
    FROM standardize_events e JOIN match_events USING (source_object_id) WHERE eligible_event
)
SELECT anomaly, (row_number() OVER (PARTITION BY anomaly ORDER BY source_object_id))::INT AS example_rank,
       * EXCLUDE anomaly, count(*) OVER (PARTITION BY anomaly) AS total_count
FROM dates WHERE if(anomaly = 'event_before_install', incident_date < other_date, other_date < incident_date)
QUALIFY example_rank <= 5
