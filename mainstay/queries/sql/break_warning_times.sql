-- uses: match_events, survival_predictions
WITH entries AS (
    SELECT asset_id, as_of_date, risk_rank, risk_rank <= ceil(annual_asset_count / 20) AS flagged
    FROM survival_predictions
), numbered AS (
    -- In a run of consecutive years, the year and its number rise together.
    SELECT *, year(as_of_date) - row_number() OVER (PARTITION BY asset_id, flagged ORDER BY as_of_date) AS spell
    FROM entries
), spells AS (
    SELECT *, if(flagged, min(as_of_date) OVER (PARTITION BY asset_id, flagged, spell), NULL) AS flagged_since
    FROM numbered
)
SELECT event_id, related_asset_id AS asset_id, incident_date, as_of_date AS ranked_on, risk_rank, flagged_since,
       date_diff('second', flagged_since, incident_date) / 86400 AS warning_days
FROM match_events LEFT JOIN spells ON related_asset_id = spells.asset_id AND year(incident_date) = year(as_of_date)
WHERE reliable_event
