-- uses: baseline_predictions, survival_predictions
SELECT asset_id, as_of_date, break_next_12m, model_score, annual_rank, b.annual_asset_count, risk_12m, risk_rank
FROM baseline_predictions b JOIN survival_predictions USING (asset_id, as_of_date) WHERE b.split = 'test'
