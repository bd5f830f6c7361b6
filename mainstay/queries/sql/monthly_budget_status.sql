WITH charges (budget_scope, budget_name, credit_limit, day, credits) AS (
    SELECT 'account', '', 60, usage_date, coalesce(credits_used, 0) FROM service_metering
    UNION ALL
    SELECT 'warehouse', warehouse_name, 40, start_time::DATE, coalesce(credits_used, 0)
    FROM warehouse_metering WHERE warehouse_name IS NOT NULL
), running AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start,
           sum(credits) OVER (PARTITION BY budget_scope, budget_name, month_start ORDER BY day) AS so_far
    FROM charges
)
SELECT budget_scope, budget_name, month_start, credit_limit, sum(credits)::DECIMAL(28, 9) AS credits_used,
       min(day) FILTER (so_far > credit_limit) AS exceeded_on
FROM running GROUP BY budget_scope, budget_name, month_start, credit_limit
