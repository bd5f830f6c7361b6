-- The saved trees' margin and their raw and calibrated risk, per pipe-year and horizon.
-- uses: reached_leaves
WITH margins AS (
    SELECT asset_id, as_of_date, sum(leaf_value) AS margin FROM reached_leaves GROUP BY ALL
), standardized AS (
    SELECT *, ln(date_diff('day', as_of_date, as_of_date + to_months(horizon_months))) - margin AS z
    FROM (SELECT *, unnest([12, 24, 36]) AS horizon_months FROM margins)
), normal AS (
    -- The normal distribution function: a power series in the middle and a continued fraction in the tails.
    SELECT z, exp(-z * z / 2) / sqrt(2 * pi()) AS density,
           CASE WHEN abs(z) < 2.5
                THEN 0.5 + density * z * list_reduce(range(40, 0, -1)::DOUBLE[], lambda s,
                      k: 1 + s * z * z / (2 * k + 1))
                ELSE abs((z > 0)::INT - density / list_reduce(range(80, 0, -1)::DOUBLE[], lambda s, k: abs(z) + k / s))
           END AS raw_risk
    FROM (SELECT DISTINCT z FROM standardized)
)
SELECT asset_id, as_of_date, horizon_months, margin, exp(least(greatest(margin, -20), 20)) AS predicted_median_days,
       raw_risk, least(greatest(raw_risk, 1e-9), 1 - 1e-9) AS clipped,
       max(1 / (1 + exp(-(intercept + slope * ln(clipped / (1 - clipped))))))
           OVER (PARTITION BY asset_id, as_of_date ORDER BY horizon_months) AS risk
FROM standardized JOIN normal USING (z) JOIN model_calibrators USING (horizon_months)
