-- uses: score_quality
SELECT split, period, n AS sample_count, positive_count, positive_rate, mean_score AS mean_model_score,
       pr_auc, roc_auc, brier_score, log_loss
FROM score_quality WHERE variant = 'baseline'
