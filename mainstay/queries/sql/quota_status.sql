WITH spend AS (
    SELECT warehouse_name, start_time,
           sum(coalesce(credits_used, 0)) OVER (PARTITION BY warehouse_name ORDER BY start_time) AS running,
           sum(coalesce(credits_used, 0)) OVER (PARTITION BY warehouse_name) AS total
    FROM warehouse_metering WHERE warehouse_name IS NOT NULL
)
SELECT warehouse_name, threshold_pct, trigger_action,
       min(start_time) FILTER (running >= 0.4 * threshold_pct) AS reached_at,
       (arg_min(running, start_time) FILTER (running >= 0.4 * threshold_pct))::DECIMAL(28, 9) AS credits_at_reach,
       max(total)::DECIMAL(28, 9) AS total_credits
FROM (SELECT *, unnest([50, 75, 80, 95]) AS threshold_pct,
             unnest(['NOTIFY', 'NOTIFY', 'SUSPEND', 'SUSPEND_IMMEDIATE']) AS trigger_action FROM spend)
GROUP BY warehouse_name, threshold_pct, trigger_action
