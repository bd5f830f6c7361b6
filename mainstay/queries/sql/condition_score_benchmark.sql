-- uses: score_and_prioritize, standardize_assets, asset_break_history
WITH ranks AS (
    SELECT asset_id IN (SELECT asset_id FROM asset_break_history WHERE year(incident_date) >= 2026) AS broken,
           count(*) OVER () AS n, priority_rank AS priority,
           row_number() OVER (ORDER BY risk_12m DESC, asset_id) AS risk,
           row_number() OVER (ORDER BY condition_score NULLS LAST, asset_id) AS condition
    FROM score_and_prioritize JOIN standardize_assets USING (asset_id)
)
SELECT ranking, budget_pct, count(*) FILTER (place <= ceil(n * budget_pct * 0.01)) AS inspected,
       count(*) FILTER (place <= ceil(n * budget_pct * 0.01) AND broken) AS hits,
       count(*) FILTER (broken) AS pipes_broken,
       if(pipes_broken = 0, 0, hits / pipes_broken) AS recall
FROM (SELECT *, unnest([1, 2, 5, 10]) AS budget_pct FROM ranks
      UNPIVOT (place FOR ranking IN (priority, risk, condition)))
GROUP BY ranking, budget_pct
