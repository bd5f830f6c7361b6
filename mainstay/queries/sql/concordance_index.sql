-- uses: survival_predictions
SELECT i.split, count(j.asset_id) AS comparable_pairs,
       count(*) FILTER (j.predicted_median_days > i.predicted_median_days) AS concordant_pairs,
       count(*) FILTER (j.predicted_median_days = i.predicted_median_days) AS tied_pairs,
       (concordant_pairs + tied_pairs / 2) / nullif(comparable_pairs, 0) AS c_index
FROM (SELECT split, predicted_median_days, if(event_observed, duration_days, NULL) AS broke_after
      FROM survival_predictions) i
LEFT JOIN survival_predictions j ON j.split = i.split AND j.duration_days > i.broke_after
GROUP BY i.split
