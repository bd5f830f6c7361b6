SELECT usage_date, service_type, round(sum(credits_used), 4)::DECIMAL(20, 4) AS credits_used,
       round(sum(credits_billed), 4)::DECIMAL(20, 4) AS credits_billed
FROM service_metering WHERE usage_date >= DATE '2026-08-31' GROUP BY ALL
