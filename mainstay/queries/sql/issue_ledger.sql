-- The issues of both sources, numbered as one ledger.
-- uses: source_cells, mains_parsed, standardize_events, match_events, same_day_counts
WITH found (table_name, source_object_id, field, issue_code) AS (
    SELECT table_name, source_object_id, field, unnest([
        if(kind = 'date' AND cleaned IS NOT NULL AND moment IS NULL, 'date_parse_failed', NULL),
        if(kind = 'number' AND cleaned IS NOT NULL AND number IS NULL, 'numeric_parse_failed', NULL),
        if(field IN ('asset_id', 'event_id') AND cleaned IS NULL, 'missing_primary_key', NULL),
        if(field IN ('installation_date', 'incident_date') AND moment IS NULL
           OR field IN ('pipe_size', 'length_m') AND number IS NULL
           OR field IN ('material', 'pressure_zone', 'related_asset_id', 'asset_type', 'break_status')
              AND cleaned IS NULL, 'missing_key_field', NULL),
        if(field IN ('criticality', 'condition_score') AND number = -1, 'default_minus_one', NULL),
        if(field = 'pipe_size' AND number <= 0, 'invalid_pipe_size', NULL),
        if(field = 'length_m' AND number <= 0, 'invalid_length', NULL),
        if(field = 'material' AND upper(cleaned) IN ('XXX', 'UNKNOWN', 'UNK', 'N/A'), 'unknown_material', NULL),
        if(field = 'related_asset_id' AND cleaned = '0', 'placeholder_related_asset_id', NULL),
        if(field = 'asset_size_reported' AND number IS NOT NULL, 'asset_size_unit_unverified', NULL)])
    FROM source_cells
    UNION ALL
    SELECT 'water_mains', source_object_id, unnest(['asset_id', 'lined_date']), unnest([
        if(invalid_primary_key AND asset_id IS NOT NULL, 'duplicate_primary_key', NULL),
        if(lined = 'YES' AND lined_date IS NULL, 'lined_date_missing', NULL)])
    FROM mains_parsed
    UNION ALL
    SELECT 'water_breaks', source_object_id,
           unnest(['event_id', 'related_asset_id', 'related_asset_id', 'incident_date', 'incident_date',
                   'normal_service_date', 'status_updated_date']),
           unnest([if(invalid_primary_key AND e.event_id IS NOT NULL, 'duplicate_primary_key', NULL),
                   if(ambiguous_asset, 'ambiguous_asset', NULL),
                   if(unmatched_asset, 'unmatched_asset', NULL),
                   if(event_before_install, 'event_before_install', NULL),
                   if(same_pipe_day_event_count > 1, 'same_pipe_same_day_multiple_events', NULL),
                   if(normal_service_date < e.incident_date, 'normal_service_date_before_incident', NULL),
                   if(status_updated_date < e.incident_date, 'status_updated_date_before_incident', NULL)])
    FROM standardize_events e JOIN match_events USING (source_object_id) JOIN same_day_counts USING (source_object_id)
), records AS (
    SELECT 'water_mains' AS table_name, source_object_id, asset_id AS record_id, asset_id FROM mains_parsed
    UNION ALL SELECT 'water_breaks', source_object_id, event_id, related_asset_id FROM standardize_events
)
SELECT printf('DQ%06d', row_number() OVER (ORDER BY table_name DESC, source_object_id, issue_code, field)) AS issue_id,
       table_name, source_object_id, record_id, asset_id, field, issue_code,
       if(issue_code ~ '.*_failed|.*_primary_key|ambiguous_asset', 'error', 'warning') AS severity,
       coalesce(raw, '') AS raw_value
FROM found JOIN records USING (table_name, source_object_id)
JOIN source_cells USING (table_name, source_object_id, field)
WHERE issue_code IS NOT NULL
