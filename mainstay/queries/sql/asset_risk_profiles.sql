-- uses: score_and_prioritize, top_drivers, asset_break_history
WITH drivers AS (
    SELECT asset_id, list(feature ORDER BY driver_rank) AS names,
           list(risk_contribution ORDER BY driver_rank) AS effects
    FROM top_drivers GROUP BY asset_id
)
SELECT asset_id, priority_rank, priority_band, recommended_action, risk_12m, risk_24m, risk_36m,
       names[1] AS driver_1_feature, effects[1] AS driver_1_contribution,
       names[2] AS driver_2_feature, effects[2] AS driver_2_contribution,
       names[3] AS driver_3_feature, effects[3] AS driver_3_contribution,
       coalesce(recorded_breaks, 0) AS recorded_breaks, incident_date AS last_break_date
FROM score_and_prioritize JOIN drivers USING (asset_id)
LEFT JOIN (FROM asset_break_history WHERE recency_rank = 1) USING (asset_id)
