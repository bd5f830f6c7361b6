SELECT start_time::DATE AS usage_date, warehouse_name,
       round(sum(credits_used_compute), 4)::DECIMAL(20, 4) AS compute_credits,
       round(sum(credits_used_cloud_services), 4)::DECIMAL(20, 4) AS cloud_services_credits,
       round(sum(credits_used), 4)::DECIMAL(20, 4) AS total_credits
FROM warehouse_metering WHERE start_time >= TIMESTAMP '2026-08-31' GROUP BY ALL
