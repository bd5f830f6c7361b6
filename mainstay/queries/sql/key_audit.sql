-- uses: source_cells
SELECT table_name, key_value, count(source_object_id) AS record_count, min(source_object_id) AS first_record,
       max(source_object_id) AS last_record
FROM (SELECT table_name, coalesce(cleaned, '') AS key_value, source_object_id
      FROM source_cells WHERE field IN ('asset_id', 'event_id')
      UNION ALL SELECT unnest(['water_mains', 'water_breaks']), '', NULL)
GROUP BY ALL HAVING key_value = '' OR record_count > 1
