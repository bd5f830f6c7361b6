-- Every pipe on every 1 January up to the scoring date, by both the standard and the curated path.
-- uses: standardize_assets, match_events, dim_asset, fact_failure
WITH pipes AS (
    SELECT 'standard' AS path, asset_id, installation_date, material, pipe_size, length_m, pressure_zone, criticality
    FROM standardize_assets WHERE model_asset_eligible
    UNION ALL
    SELECT 'curated', asset_id, installation_date, material, pipe_size, length_m, pressure_zone, criticality
    FROM dim_asset WHERE model_asset_eligible
), breaks AS (
    SELECT 'standard' AS path, related_asset_id AS asset_id, incident_date FROM match_events WHERE reliable_event
    UNION ALL SELECT 'curated', related_asset_id, incident_date FROM fact_failure WHERE reliable_event
), dated AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 YEAR)) AS as_of_date
    FROM pipes
), counted AS (
    SELECT dated.*, count(*) FILTER (incident_date < as_of_date) AS past,
           count(*) FILTER (incident_date < as_of_date AND incident_date >= as_of_date - INTERVAL 3 YEAR) AS recent,
           max(incident_date) FILTER (incident_date < as_of_date) AS latest,
           count(*) FILTER (year(incident_date) = year(as_of_date)) AS coming
    FROM dated LEFT JOIN breaks USING (path, asset_id) WHERE installation_date < as_of_date GROUP BY ALL
)
SELECT path, asset_id, as_of_date,
       date_diff('second', installation_date, as_of_date) / (365.2425 * 86400)::DOUBLE AS age_years,
       material, pipe_size, length_m, pressure_zone, past AS past_break_count, recent AS breaks_last_3y,
       date_diff('second', latest, as_of_date) / (365.2425 * 86400)::DOUBLE AS years_since_last_break,
       (past > 0)::INT AS had_prior_break, (coming > 0)::INT AS break_next_12m,
       CASE WHEN year(as_of_date) <= 2021 THEN 'train' WHEN year(as_of_date) <= 2023 THEN 'validation'
            WHEN year(as_of_date) <= 2025 THEN 'test' END AS split,
       criticality
FROM counted
