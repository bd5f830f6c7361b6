-- uses: match_events
SELECT related_asset_id AS asset_id, count(*) AS break_count, min(incident_date) AS first_break_date,
       max(incident_date) AS last_break_date, count(*) FILTER (year(incident_date) < 2026) AS past_break_count,
       count(*) FILTER (year(incident_date) BETWEEN 2023 AND 2025) AS breaks_last_3y,
       count(*) FILTER (year(incident_date) >= 2026) AS breaks_since_scoring
FROM match_events WHERE reliable_event GROUP BY ALL
