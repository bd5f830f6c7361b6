-- uses: source_cells, standardize_events, match_events
SELECT dimension, coalesce(first, '') AS value_1, coalesce(second, '') AS value_2, count(*) AS n
FROM (SELECT field, raw, '' FROM source_cells WHERE field IN ('status', 'material', 'pressure_zone')
      UNION ALL SELECT 'type_status', asset_type, break_status FROM standardize_events
      UNION ALL SELECT 'reliable_year', year(incident_date)::VARCHAR, '' FROM match_events WHERE reliable_event)
    entries(dimension, first, second)
GROUP BY ALL
