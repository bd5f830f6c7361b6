-- uses: match_events
FROM (
    SELECT count(*) AS events, count(*) FILTER (eligible_event) AS eligible_main_completed,
           count(*) FILTER (eligible_event AND matched_asset) AS eligible_matched,
           count(*) FILTER (eligible_event AND unmatched_asset) AS eligible_unmatched,
           count(*) FILTER (eligible_event AND ambiguous_asset) AS eligible_ambiguous,
           count(*) FILTER (eligible_event AND event_before_install) AS eligible_event_before_install,
           count(*) FILTER (reliable_event) AS reliable_events
    FROM match_events
) UNPIVOT (n FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'disposition:' || event_disposition, count(source_object_id)
FROM unnest(['not_main', 'repair_not_completed', 'invalid_event_id', 'invalid_event_date', 'ambiguous_asset',
             'unmatched_asset', 'invalid_installation_date', 'event_before_install', 'reliable_event'])
    dispositions(event_disposition)
LEFT JOIN match_events USING (event_disposition) GROUP BY ALL
