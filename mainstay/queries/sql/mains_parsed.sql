-- The typed register, sentinels still in place.
-- uses: mains_text, source_cells
WITH typed AS (
    SELECT source_object_id, map(list(field), list(number)) AS numbers, map(list(field), list(moment)) AS moments
    FROM source_cells WHERE table_name = 'water_mains' AND kind <> 'text' GROUP BY ALL
)
SELECT mains_text.* REPLACE (
           upper(status) AS status, upper(pressure_zone) AS pressure_zone, upper(material) AS material,
           moments['lined_date'] AS lined_date, moments['installation_date'] AS installation_date,
           numbers['pipe_size'] AS pipe_size, numbers['criticality'] AS criticality,
           numbers['condition_score'] AS condition_score, numbers['length_m'] AS length_m),
       count(asset_id) OVER (PARTITION BY asset_id) <> 1 AS invalid_primary_key
FROM mains_text JOIN typed ON mains_text.source_object_id = typed.source_object_id
