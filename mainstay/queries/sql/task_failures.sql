SELECT database_name, schema_name, task_name, task_state, error_message, scheduled_time, completed_time
FROM task_history WHERE task_state = 'FAILED' AND scheduled_time >= TIMESTAMP '2026-09-23 18:00:00'
