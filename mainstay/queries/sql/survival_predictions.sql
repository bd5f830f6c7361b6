-- uses: survival_dataset_build, calibrated_risks
SELECT asset_id, as_of_date, split, event_observed, next_break_date, duration_days, followup_days,
       predicted_median_days, risk_12m, risk_24m, risk_36m,
       row_number() OVER (PARTITION BY as_of_date ORDER BY risk_12m DESC, asset_id) AS risk_rank,
       count(*) OVER (PARTITION BY as_of_date) AS annual_asset_count
FROM survival_dataset_build JOIN calibrated_risks USING (asset_id, as_of_date)
