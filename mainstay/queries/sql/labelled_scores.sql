-- Every model's score beside its known label, once under its year and once under 'all'.
-- uses: baseline_predictions, tree_risks, horizon_outcomes
WITH scores AS (
    SELECT asset_id, as_of_date, split, horizon_months::INT AS horizon_months, broke,
           unnest(['baseline', 'raw', 'calibrated']) AS variant, unnest([model_score, raw_risk, risk]) AS score
    FROM baseline_predictions JOIN tree_risks USING (asset_id, as_of_date)
    JOIN horizon_outcomes USING (asset_id, as_of_date, horizon_months) WHERE known
)
SELECT *, unnest(['all', year(as_of_date)::VARCHAR]) AS period
FROM scores WHERE variant <> 'baseline' OR horizon_months = 12
