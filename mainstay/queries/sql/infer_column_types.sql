-- uses: source_cells
SELECT table_name, field AS column_name, count(cleaned) AS value_count, count(number) AS number_count,
       count(*) FILTER (lower(cleaned) IN ('true', 'false')) AS boolean_count,
       CASE value_count WHEN 0 THEN 'string' WHEN number_count THEN 'double' WHEN boolean_count THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM source_cells GROUP BY table_name, field
