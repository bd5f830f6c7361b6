-- uses: standardize_events, standardize_assets, feature_panel
WITH on_time AS (
    FROM standardize_events WHERE coalesce(status_updated_date < TIMESTAMP '2026-01-01', true)
    QUALIFY count(event_id) OVER (PARTITION BY event_id) = 1
), breaks AS (
    SELECT asset_id, incident_date FROM on_time JOIN standardize_assets ON asset_id = related_asset_id
    WHERE model_asset_eligible AND asset_type = 'MAIN' AND break_status = 'REPAIR COMPLETED'
      AND incident_date >= installation_date
), compared AS (
    SELECT asset_id, as_of_date,
           count(*) FILTER (incident_date < as_of_date) AS old_past_break_count,
           any_value(past_break_count) AS new_past_break_count,
           count(*) FILTER (year(as_of_date) - year(incident_date) BETWEEN 1 AND 3) AS old_breaks_last_3y,
           any_value(breaks_last_3y) AS new_breaks_last_3y,
           date_diff('second', max(incident_date) FILTER (incident_date < as_of_date), as_of_date) / 31556952
               AS old_years_since_last_break,
           any_value(years_since_last_break) AS new_years_since_last_break,
           (count(*) FILTER (year(incident_date) = year(as_of_date)) > 0)::INT AS old_break_next_12m,
           any_value(break_next_12m) AS new_break_next_12m
    FROM feature_panel LEFT JOIN breaks USING (asset_id) GROUP BY asset_id, as_of_date
)
FROM compared
WHERE old_past_break_count <> new_past_break_count OR old_breaks_last_3y <> new_breaks_last_3y
   OR old_years_since_last_break IS DISTINCT FROM new_years_since_last_break OR old_break_next_12m <> new_break_next_12m
