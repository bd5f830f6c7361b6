-- uses: score_and_prioritize, top_drivers, scoring_snapshot
WITH texts AS (
    SELECT asset_id, list(format('{}: {} ({})',
               (MAP {'past_break_count': 'Past breaks', 'breaks_last_3y': 'Breaks in last 3 years',
                     'years_since_last_break': 'Years since last break', 'had_prior_break': 'Has broken before',
                     'age_years': 'Age (years)', 'material': 'Material', 'pipe_size': 'Diameter (mm)',
                     'length_m': 'Length (m)', 'pressure_zone': 'Pressure zone'})[feature],
               coalesce(format('{:,}', TRY_CAST(round_even(TRY_CAST(feature_value AS DOUBLE), 0) AS BIGINT)),
                     feature_value),
               direction) ORDER BY driver_rank) AS drivers
    FROM top_drivers GROUP BY asset_id
)
SELECT priority_rank, asset_id, priority_band, round_even(100 * risk_12m, 1) AS risk_12m_pct, recommended_action,
       drivers[1] AS driver_1, drivers[2] AS driver_2, drivers[3] AS driver_3, material,
       round_even(criticality_used, 0)::INT || if(criticality_was_imputed, ' (estimated)', '') AS criticality_shown
FROM score_and_prioritize JOIN texts USING (asset_id) JOIN scoring_snapshot USING (asset_id)
WHERE priority_band IN ('IMMEDIATE', 'HIGH') ORDER BY priority_rank LIMIT 500
