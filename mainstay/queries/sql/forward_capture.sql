-- uses: score_and_prioritize, asset_break_history
SELECT (SELECT count(*) FROM score_and_prioritize) AS pipes_scored, count(*) AS pipes_broken,
       count(*) FILTER (priority_percentile >= 95) AS caught_top_5pct,
       count(*) FILTER (priority_percentile >= 90) AS caught_top_10pct
FROM score_and_prioritize WHERE asset_id IN (SELECT asset_id FROM asset_break_history WHERE year(incident_date) >= 2026)
