-- uses: aligned_predictions
SELECT count(*) AS sample_count, count(*) FILTER (break_next_12m = 1) AS positive_count,
       nullif(corr(annual_rank, risk_rank), 'NaN') AS rank_correlation,
       nullif(corr(model_score, risk_12m), 'NaN') AS probability_correlation,
       avg(abs(model_score - risk_12m)) AS mean_absolute_difference
FROM aligned_predictions
