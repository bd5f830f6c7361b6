-- uses: feature_panel
WITH fitted AS (
    SELECT 'train' AS fitted_on, * FROM feature_panel WHERE split = 'train'
    UNION ALL SELECT 'train+validation', * FROM feature_panel WHERE split <> 'test'
), numbers AS (
    SELECT fitted_on, input, value, median(value) OVER (PARTITION BY fitted_on, input) AS fill
    FROM fitted UNPIVOT INCLUDE NULLS (value FOR input IN (
        age_years, pipe_size, length_m, past_break_count, breaks_last_3y, years_since_last_break, had_prior_break))
), categories AS (
    SELECT fitted_on, input, value, count(*) AS n FROM fitted UNPIVOT (value FOR input IN (material, pressure_zone))
    GROUP BY ALL
)
SELECT fitted_on, input AS feature_name, input AS source_feature, 'number' AS feature_kind, fill AS fill_number,
       NULL::VARCHAR AS fill_text, avg(coalesce(value, fill)) AS center,
       if(min(value) = max(value), 1, stddev_pop(coalesce(value, fill))) AS spread
FROM numbers WHERE fill IS NOT NULL GROUP BY ALL
UNION ALL
SELECT fitted_on, input || ':missing', input, 'missing', NULL, NULL, avg((value IS NULL)::INT),
       stddev_pop((value IS NULL)::INT)
FROM numbers WHERE fill IS NOT NULL GROUP BY fitted_on, input HAVING count(value) < count(*)
UNION ALL
SELECT fitted_on, input || '=' || value, input, 'category', NULL,
       first(value) OVER (PARTITION BY fitted_on, input ORDER BY n DESC, value), 0, 1
FROM categories
