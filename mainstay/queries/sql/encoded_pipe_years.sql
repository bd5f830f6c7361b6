-- The value of each saved feature, for every pipe-year and for the scoring date.
-- uses: pipe_years
WITH inputs AS (
    SELECT asset_id, as_of_date, split,
           unnest(['', 'material', 'pressure_zone', 'age_years', 'pipe_size', 'length_m', 'past_break_count',
                   'breaks_last_3y', 'years_since_last_break', 'had_prior_break']) AS source_feature,
           unnest([NULL, material, pressure_zone]) AS text,
           unnest([NULL, NULL, NULL, age_years, pipe_size, length_m, past_break_count, breaks_last_3y,
                   years_since_last_break, had_prior_break]) AS number
    FROM pipe_years WHERE path = 'standard'
)
SELECT asset_id, as_of_date, split, feature_name, source_feature, logit_weight,
       (CASE feature_kind WHEN 'number' THEN coalesce(number, fill_number)
                          WHEN 'missing' THEN (number IS NULL AND text IS NULL)::INT
                          WHEN 'category' THEN (coalesce(text, fill_text) = category)::INT
                          ELSE 1 END - center) / spread AS encoded_value
FROM inputs JOIN model_features USING (source_feature)
