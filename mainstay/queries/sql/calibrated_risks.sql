-- uses: tree_risks
SELECT asset_id, as_of_date, predicted_median_days, max(risk) FILTER (horizon_months = 12) AS risk_12m,
       max(risk) FILTER (horizon_months = 24) AS risk_24m, max(risk) FILTER (horizon_months = 36) AS risk_36m
FROM tree_risks GROUP BY ALL
