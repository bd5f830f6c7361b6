-- uses: feature_panel, encoded_pipe_years
WITH scores AS (
    SELECT asset_id, as_of_date, 1 / (1 + exp(-sum(logit_weight * encoded_value ORDER BY feature_name))) AS model_score
    FROM encoded_pipe_years GROUP BY ALL
)
SELECT asset_id, as_of_date, split, break_next_12m, model_score,
       row_number() OVER (PARTITION BY as_of_date ORDER BY model_score DESC, asset_id) AS annual_rank,
       count(*) OVER (PARTITION BY as_of_date) AS annual_asset_count,
       100 * (annual_asset_count - annual_rank + 1) / annual_asset_count AS annual_risk_percentile,
       annual_rank <= ceil(annual_asset_count * 0.01) AS is_top_1pct,
       annual_rank <= ceil(annual_asset_count * 0.02) AS is_top_2pct,
       annual_rank <= ceil(annual_asset_count * 0.05) AS is_top_5pct
FROM feature_panel JOIN scores USING (asset_id, as_of_date)
