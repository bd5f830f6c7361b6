-- Average precision as the mean precision at each positive, and ROC-AUC from the rank sum.
-- uses: labelled_scores
WITH placed AS (
    SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS clipped,
           avg(broke) OVER (PARTITION BY variant, horizon_months, split, period ORDER BY score DESC) AS precision,
           (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM labelled_scores WINDOW rising AS (PARTITION BY variant, horizon_months, split, period ORDER BY score)
)
SELECT variant, horizon_months, split, period, count(*) AS n, sum(broke)::BIGINT AS positive_count,
       avg(broke) AS positive_rate, avg(score) AS mean_score, avg(precision) FILTER (broke = 1) AS pr_auc,
       (avg(midrank) FILTER (broke = 1) - (positive_count + 1) / 2) / nullif(n - positive_count, 0) AS roc_auc,
       avg((score - broke) ^ 2) AS brier_score, -avg(ln(if(broke = 1, clipped, 1 - clipped))) AS log_loss
FROM placed GROUP BY variant, horizon_months, split, period
