-- uses: feature_panel, curated_layer_build
WITH compared AS (
    SELECT asset_id, as_of_date,
           CASE WHEN c.split IS NULL THEN 'only_standard' WHEN s.split IS NULL THEN 'only_curated' ELSE 'changed' END
               AS difference,
           if(difference <> 'changed', '', concat_ws(',',
               if(abs(s.age_years - c.age_years) > 1e-11, 'age_years', NULL),
               if(s.break_next_12m <> c.break_next_12m, 'break_next_12m', NULL),
               if(s.breaks_last_3y <> c.breaks_last_3y, 'breaks_last_3y', NULL),
               if(s.had_prior_break <> c.had_prior_break, 'had_prior_break', NULL),
               if(s.past_break_count <> c.past_break_count, 'past_break_count', NULL),
               if(s.years_since_last_break IS DISTINCT FROM c.years_since_last_break, 'years_since_last_break', NULL)))
               AS changed_columns,
           s.age_years AS standard_age_years, c.age_years AS curated_age_years,
           s.past_break_count AS standard_past_break_count, c.past_break_count AS curated_past_break_count
    FROM feature_panel s FULL JOIN curated_layer_build c USING (asset_id, as_of_date)
)
FROM compared WHERE difference <> 'changed' OR changed_columns <> ''
