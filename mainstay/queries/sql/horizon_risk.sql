-- uses: tree_risks
SELECT asset_id, as_of_date, margin, predicted_median_days,
       predicted_median_days * 12 / 365.2425 AS predicted_median_months,
       max(raw_risk) FILTER (horizon_months = 12) AS raw_risk_12m,
       max(raw_risk) FILTER (horizon_months = 24) AS raw_risk_24m,
       max(raw_risk) FILTER (horizon_months = 36) AS raw_risk_36m
FROM tree_risks WHERE year(as_of_date) < 2026 GROUP BY ALL
