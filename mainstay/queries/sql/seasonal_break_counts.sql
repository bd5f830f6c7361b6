-- uses: match_events
SELECT range::INT AS calendar_month, count(incident_date) AS breaks, count(DISTINCT related_asset_id) AS broken_pipes,
       count(incident_date) / nullif(sum(count(incident_date)) OVER (), 0) AS share_of_breaks
FROM range(1, 13) LEFT JOIN match_events ON reliable_event AND month(incident_date) = range GROUP BY range
