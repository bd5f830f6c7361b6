-- uses: stage_assets, stage_events
SELECT (SELECT count(*) FROM stage_assets) AS mains, count(*) AS all_breaks,
       (SELECT count(*) FROM stage_assets WHERE install_date IS NULL) AS bad_install_dates,
       count(*) FILTER (dq_bad_date) AS bad_dates, count(*) FILTER (dq_is_service_break) AS service_line_breaks,
       count(*) FILTER (dq_not_completed) AS cancelled_or_open,
       count(*) FILTER (dq_placeholder_date) AS placeholder_dates, count(*) FILTER (dq_unlinked) AS unlinked_to_pipe,
       count(*) FILTER (is_valid_break) AS valid_breaks,
       ((2000 * valid_breaks + all_breaks) // nullif(2 * all_breaks, 0) * 0.1)::DECIMAL(4, 1) AS pct_valid
FROM stage_events
