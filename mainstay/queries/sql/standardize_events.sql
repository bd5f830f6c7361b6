-- uses: breaks_text, source_cells
WITH typed AS (
    SELECT source_object_id, map(list(field), list(number)) AS numbers, map(list(field), list(moment)) AS moments
    FROM source_cells WHERE table_name = 'water_breaks' AND kind <> 'text' GROUP BY ALL
)
SELECT breaks_text.* REPLACE (
           upper(asset_type) AS asset_type, upper(break_status) AS break_status,
           upper(asset_material) AS asset_material,
           moments['incident_date'] AS incident_date, moments['status_updated_date'] AS status_updated_date,
           moments['normal_service_date'] AS normal_service_date, moments['update_date'] AS update_date,
           numbers['asset_depth_m'] AS asset_depth_m, numbers['frost_depth_m'] AS frost_depth_m,
           numbers['asset_size_reported'] AS asset_size_reported, numbers['x'] AS x, numbers['y'] AS y,
           numbers['reported_installation_year'] AS reported_installation_year),
       count(event_id) OVER (PARTITION BY event_id) <> 1 AS invalid_primary_key
FROM breaks_text JOIN typed ON breaks_text.source_object_id = typed.source_object_id
