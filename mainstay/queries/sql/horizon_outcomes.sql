-- uses: survival_dataset_build
SELECT asset_id, as_of_date, horizon_months,
       coalesce(next_break_date < as_of_date + to_months(horizon_months), false)::INT AS broke,
       as_of_date + to_months(horizon_months) <= TIMESTAMP '2026-01-01' AS known
FROM (SELECT *, unnest([12, 24, 36]) AS horizon_months FROM survival_dataset_build)
