-- uses: score_and_prioritize
SELECT priority_band, band_order, count(asset_id) AS pipes,
       (sum(count(asset_id)) OVER (ORDER BY band_order))::BIGINT AS cumulative_pipes,
       count(asset_id) / nullif(sum(count(asset_id)) OVER (), 0) AS share,
       min(priority_score) AS min_priority_score, max(priority_score) AS max_priority_score
FROM (VALUES ('IMMEDIATE', 1), ('HIGH', 2), ('PLANNED', 3), ('MONITOR', 4)) bands(priority_band, band_order)
LEFT JOIN score_and_prioritize USING (priority_band) GROUP BY priority_band, band_order
