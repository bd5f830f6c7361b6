-- uses: score_and_prioritize
WITH reranked AS (
    SELECT weight_pct, priority_band AS default_band, row_number() OVER (
               PARTITION BY weight_pct
               ORDER BY urgency_score * (1 - weight_pct / 100 + weight_pct / 100 * criticality_used / 10) DESC,
                        risk_12m DESC, asset_id) AS priority_rank
    FROM (SELECT *, unnest([0, 50, 100]) AS weight_pct FROM score_and_prioritize)
)
SELECT weight_pct, default_band, priority_band AS new_band, count(*) AS pipes
FROM reranked JOIN score_and_prioritize USING (priority_rank) GROUP BY ALL
