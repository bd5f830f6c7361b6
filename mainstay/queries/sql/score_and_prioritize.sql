-- uses: scoring_snapshot, calibrated_risks
WITH scored AS (
    SELECT asset_id, predicted_median_days * 12 / 365.2425 AS predicted_median_months, risk_12m, risk_24m, risk_36m,
           criticality IS NULL AS criticality_was_imputed,
           least(greatest(coalesce(criticality, median(criticality) OVER (), 5), 0), 10) AS criticality_used,
           100 * (0.6 * risk_12m + 0.3 * risk_24m + 0.1 * risk_36m) AS urgency_score,
           urgency_score * (0.8 + 0.2 * criticality_used / 10) AS priority_score
    FROM scoring_snapshot JOIN calibrated_risks USING (asset_id, as_of_date)
)
SELECT *, row_number() OVER (ORDER BY priority_score DESC, risk_12m DESC, asset_id) AS priority_rank,
       100 * (count(*) OVER () - priority_rank + 1) / count(*) OVER () AS priority_percentile,
       CASE WHEN priority_rank / count(*) OVER () <= 0.01 THEN 'IMMEDIATE'
            WHEN priority_rank / count(*) OVER () <= 0.05 THEN 'HIGH'
            WHEN priority_rank / count(*) OVER () <= 0.20 THEN 'PLANNED' ELSE 'MONITOR' END AS priority_band,
       CASE priority_band WHEN 'IMMEDIATE' THEN 'engineering review and inspection planning now'
                          WHEN 'HIGH' THEN 'inspect within 3 months'
                          WHEN 'PLANNED' THEN 'include in 12 month maintenance plan'
                          ELSE 'routine monitoring' END AS recommended_action
FROM scored
