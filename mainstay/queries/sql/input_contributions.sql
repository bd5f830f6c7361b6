-- Each model input's effect on each current pipe's risk, ranked within the pipe.
-- uses: scoring_snapshot, tree_contributions
WITH inputs AS (
    SELECT asset_id, unnest(range(9)) AS place,
           unnest(['age_years', 'material', 'pipe_size', 'length_m', 'pressure_zone', 'past_break_count',
                   'breaks_last_3y', 'years_since_last_break', 'had_prior_break']) AS feature,
           unnest([printf('%.6g', age_years), material, printf('%.6g', pipe_size), printf('%.6g', length_m),
                   pressure_zone, past_break_count::VARCHAR, breaks_last_3y::VARCHAR,
                   printf('%.6g', years_since_last_break), had_prior_break::VARCHAR]) AS shown
    FROM scoring_snapshot
), effects AS (
    SELECT asset_id, source_feature AS feature, 0 - sum(contribution) AS effect
    FROM tree_contributions JOIN model_features USING (feature_name) GROUP BY ALL
)
SELECT asset_id,
       (row_number() OVER (PARTITION BY asset_id ORDER BY abs(coalesce(effect, 0)) DESC, place))::INT AS driver_rank,
       feature, coalesce(shown, 'missing') AS feature_value, coalesce(effect, 0) AS risk_contribution,
       if(effect > 0, 'raises risk', 'reduces risk') AS direction, place
FROM inputs LEFT JOIN effects USING (asset_id, feature)
