SELECT query_id, user_name, role_name, warehouse_name, query_tag, left(query_text, 200) AS query_preview,
       round(total_elapsed_time * 0.001, 1)::DECIMAL(20, 1) AS elapsed_s,
       (sign(bytes_scanned) * ((abs(bytes_scanned)::HUGEINT * 1000 + (1 << 29)) >> 30)::BIGINT * 0.001)::DECIMAL(20, 3)
           AS gb_scanned,
       start_time
FROM query_history WHERE warehouse_name IS NOT NULL AND start_time >= TIMESTAMP '2026-09-23 18:00:00'
ORDER BY total_elapsed_time DESC NULLS LAST, query_id LIMIT 50
