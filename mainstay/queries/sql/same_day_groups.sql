-- uses: match_events
SELECT scope, related_asset_id, incident_date::DATE AS incident_day, count(DISTINCT event_id) AS event_count,
       count(*) AS record_count, list_sort(list_distinct(list(event_id))) AS event_ids
FROM (SELECT 'all' AS scope, * FROM match_events
      UNION ALL SELECT 'eligible', * FROM match_events WHERE eligible_event
      UNION ALL SELECT 'reliable', * FROM match_events WHERE reliable_event)
WHERE related_asset_id IS NOT NULL AND incident_date IS NOT NULL
GROUP BY ALL HAVING event_count > 1
