SELECT round(sum(credits_used), 2)::DECIMAL(20, 2) AS credits_used_30d,
       round(sum(if(service_type = 'AI_SERVICES', credits_used, 0)), 2)::DECIMAL(20, 2) AS ai_credits_30d,
       round(sum(if(usage_date = DATE '2026-09-30', credits_used, 0)), 2)::DECIMAL(20, 2) AS credits_today
FROM service_metering WHERE usage_date >= DATE '2026-08-31'
