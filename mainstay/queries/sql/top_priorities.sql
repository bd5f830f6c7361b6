-- uses: score_and_prioritize, top_drivers
SELECT priority_rank, asset_id, risk_12m, predicted_median_months, priority_score, priority_band,
       string_agg(feature, ', ' ORDER BY driver_rank) AS drivers
FROM score_and_prioritize JOIN top_drivers USING (asset_id) WHERE priority_rank <= 10 GROUP BY ALL
