SELECT warehouse_name, start_time::DATE AS usage_date, sum(m.credits_used)::DECIMAL(28, 9) AS credits_used
FROM warehouse_metering m WHERE warehouse_name IS NOT NULL GROUP BY ALL HAVING sum(m.credits_used) > 5
