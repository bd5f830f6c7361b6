-- uses: aligned_predictions
WITH chosen AS (
    SELECT budget_pct, break_next_12m = 1 AS hit, annual_rank <= ceil(annual_asset_count * budget_pct * 0.01) AS b,
           risk_rank <= ceil(annual_asset_count * budget_pct * 0.01) AS s
    FROM (SELECT *, unnest([1, 2, 5]) AS budget_pct FROM aligned_predictions)
)
SELECT budget_pct, count(*) FILTER (b) AS inspected, count(*) FILTER (b AND hit) AS baseline_hits,
       count(*) FILTER (s AND hit) AS survival_hits, survival_hits - baseline_hits AS hit_difference,
       count(*) FILTER (b AND s) AS overlap_count, count(*) FILTER (b OR s) AS union_count,
       overlap_count / nullif(union_count, 0) AS jaccard,
       count(*) FILTER (hit AND b AND NOT s) AS baseline_only_hits,
       count(*) FILTER (hit AND s AND NOT b) AS survival_only_hits
FROM chosen GROUP BY budget_pct
