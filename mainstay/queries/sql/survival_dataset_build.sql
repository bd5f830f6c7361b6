-- uses: feature_panel, match_events
SELECT asset_id, as_of_date, split, min(incident_date) AS next_break_date,
       next_break_date IS NOT NULL AS event_observed,
       coalesce(next_break_date = as_of_date, false) AS event_at_reference_time,
       greatest(date_diff('second', as_of_date, coalesce(next_break_date, TIMESTAMP '2026-01-01')) / 86400, 1 / 1440)
           AS duration_days,
       date_diff('second', as_of_date, TIMESTAMP '2026-01-01') / 86400 AS followup_days
FROM feature_panel
LEFT JOIN (FROM match_events WHERE reliable_event AND incident_date < TIMESTAMP '2026-01-01')
    ON related_asset_id = asset_id AND incident_date >= as_of_date
GROUP BY asset_id, as_of_date, split
