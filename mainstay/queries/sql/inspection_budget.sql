-- uses: labelled_scores
WITH ranked AS (
    SELECT *, row_number() OVER (cohort ORDER BY score DESC, asset_id) AS place, count(*) OVER cohort AS n
    FROM labelled_scores WHERE variant <> 'raw'
    WINDOW cohort AS (PARTITION BY variant, horizon_months, period, as_of_date)
), chosen AS (
    SELECT *, place <= ceil(n * budget_pct * 0.01) AS picked
    FROM (SELECT *, unnest([1, 2, 5]) AS budget_pct FROM ranked)
)
SELECT if(variant = 'baseline', 'baseline', 'survival') AS model, horizon_months, split, period, budget_pct,
       count(*) FILTER (picked) AS inspected, count(*) FILTER (picked AND broke = 1) AS hits,
       sum(broke)::BIGINT AS positives,
       hits / inspected AS precision, if(positives = 0, 0, hits / positives) AS recall,
       hits / inspected / nullif(avg(broke), 0) AS lift
FROM chosen GROUP BY variant, horizon_months, split, period, budget_pct
