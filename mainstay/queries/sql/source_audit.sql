-- uses: mains_text, breaks_text, mains_parsed, standardize_events, match_events
FROM (
    SELECT count(*) FILTER (p.asset_id IS NULL) AS blank_asset_id,
           count(*) FILTER (t.pipe_size IS NULL OR p.pipe_size <= 0) AS invalid_pipe_size,
           count(*) FILTER (p.length_m <= 0) AS nonpositive_length,
           count(*) FILTER (p.criticality = -1) AS default_criticality,
           count(*) FILTER (p.condition_score = -1) AS default_condition_score
    FROM mains_parsed p JOIN mains_text t USING (source_object_id)
) UNPIVOT (n FOR finding IN (COLUMNS(*)))
UNION ALL
FROM (
    SELECT count(*) FILTER (e.event_id IS NULL) AS blank_event_id,
           count(*) FILTER (day(e.incident_date) > 12) AS month_first_evidence,
           count(*) FILTER (eligible_event AND e.related_asset_id = '0') AS related_id_zero,
           count(*) FILTER (eligible_event AND e.related_asset_id IS NULL) AS related_id_blank,
           count(*) FILTER (eligible_event AND e.status_updated_date < e.incident_date) AS status_before_incident,
           count(*) FILTER (eligible_event AND e.normal_service_date < e.incident_date) AS service_before_incident,
           count(*) FILTER (eligible_event AND e.update_date < e.incident_date) AS update_before_incident,
           count(t.asset_size_reported) FILTER (eligible_event AND matched_asset) AS size_reported,
           count(*) FILTER (eligible_event AND e.asset_size_reported = p.pipe_size) AS size_agrees,
           count(*) FILTER (reliable_event AND e.incident_date = date_trunc('year', e.incident_date))
                 AS new_year_midnight
    FROM standardize_events e JOIN breaks_text t USING (source_object_id) JOIN match_events USING (source_object_id)
    LEFT JOIN mains_parsed p ON p.asset_id = e.related_asset_id AND NOT p.invalid_primary_key
) UNPIVOT (n FOR finding IN (COLUMNS(*)))
