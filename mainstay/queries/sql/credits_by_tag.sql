SELECT start_time::DATE AS usage_date, coalesce(nullif(query_tag, ''), 'untagged') AS query_tag, warehouse_name,
       count(*) AS queries, round(sum(credits_attributed_compute), 6)::DECIMAL(22, 6) AS credits_attributed
FROM query_attribution WHERE start_time >= TIMESTAMP '2026-08-31' GROUP BY 1, 2, 3
