-- uses: standardize_assets, standardize_events, match_events
WITH breaks AS (
    SELECT source_object_id, related_asset_id AS asset_id, incident_date FROM match_events WHERE reliable_event
), sign_offs AS (
    SELECT DISTINCT asset_id, status_updated_date AS as_of_date,
           installation_date, material, pipe_size, length_m, pressure_zone
    FROM breaks JOIN standardize_events USING (source_object_id) JOIN standardize_assets USING (asset_id)
    WHERE status_updated_date > installation_date AND status_updated_date < TIMESTAMP '2026-01-01'
), counted AS (
    SELECT sign_offs.*, count(*) FILTER (incident_date < as_of_date) AS past,
           count(*) FILTER (incident_date < as_of_date AND incident_date >= as_of_date - INTERVAL 3 YEAR) AS recent,
           max(incident_date) FILTER (incident_date < as_of_date) AS latest,
           min(incident_date) FILTER (incident_date >= as_of_date AND incident_date < TIMESTAMP '2026-01-01') AS coming
    FROM sign_offs JOIN breaks USING (asset_id) GROUP BY ALL
)
SELECT asset_id, as_of_date,
       date_diff('second', installation_date, as_of_date) / (365.2425 * 86400)::DOUBLE AS age_years,
       material, pipe_size, length_m, pressure_zone, past AS past_break_count, recent AS breaks_last_3y,
       date_diff('second', latest, as_of_date) / (365.2425 * 86400)::DOUBLE AS years_since_last_break,
       (past > 0)::INT AS had_prior_break, coming AS next_break_date, coming IS NOT NULL AS event_observed,
       coalesce(coming = as_of_date, false) AS event_at_reference_time,
       greatest(date_diff('second', as_of_date, coalesce(coming, TIMESTAMP '2026-01-01')) / 86400, 1 / 1440)
           AS duration_days,
       date_diff('second', as_of_date, TIMESTAMP '2026-01-01') / 86400 AS followup_days
FROM counted
