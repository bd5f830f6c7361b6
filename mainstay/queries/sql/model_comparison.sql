-- uses: score_quality
WITH metrics AS (
    FROM (SELECT variant, pr_auc, roc_auc, brier_score, log_loss, mean_score AS mean_predicted_probability,
                 abs(mean_score - positive_rate) AS absolute_calibration_gap
          FROM score_quality WHERE split = 'test' AND period = 'all' AND horizon_months = 12)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE variant)))
)
SELECT metric, max(value) FILTER (variant = 'baseline') AS baseline,
       max(value) FILTER (variant = 'calibrated') AS survival,
       survival - baseline AS difference,
       CASE WHEN metric LIKE '%auc' THEN 1 WHEN metric NOT LIKE 'mean%' THEN -1 END * difference / nullif(baseline, 0)
           AS relative_improvement,
       CASE WHEN metric NOT LIKE 'mean%' THEN metric LIKE '%auc' END AS higher_is_better
FROM metrics GROUP BY metric
