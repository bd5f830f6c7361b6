-- uses: scoring_snapshot
SELECT facet, facet_value, count(*) AS pipes,
       (row_number() OVER (PARTITION BY facet ORDER BY facet_value))::INT AS sort_order
FROM scoring_snapshot UNPIVOT (facet_value FOR facet IN (material, pressure_zone)) GROUP BY facet, facet_value
