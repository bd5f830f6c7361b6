-- uses: score_quality, survival_predictions
WITH splits AS (
    SELECT split, count(asset_id) AS sample_count, count(next_break_date) AS observed_event_count,
           avg(abs(predicted_median_days - duration_days)) FILTER (event_observed) * 12 / 365.2425
                 AS median_time_mae_months
    FROM unnest(['train', 'validation', 'test']) names(split) LEFT
    JOIN survival_predictions USING (split) GROUP BY split
), expected AS (
    SELECT *, unnest([12, 24, 36]) AS horizon_months, 'all' AS period
    FROM (SELECT *, unnest(['raw', 'calibrated']) AS variant FROM splits)
)
SELECT split, variant, horizon_months, sample_count, observed_event_count, median_time_mae_months,
       coalesce(n, 0) AS eligible_count, coalesce(positive_count, 0) AS positive_count, positive_rate,
       mean_score AS mean_risk, pr_auc, roc_auc, brier_score, log_loss
FROM expected LEFT JOIN score_quality USING (split, variant, horizon_months, period)
