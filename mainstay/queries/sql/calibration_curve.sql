-- uses: labelled_scores
SELECT if(variant = 'baseline', 'baseline', 'survival') AS model, horizon_months, split, bin_order, risk_bin,
       count(*) AS sample_count, sum(broke)::BIGINT AS positive_count, avg(score) AS mean_risk,
       avg(broke) AS positive_rate
FROM (VALUES (1, '<0.1%', 0, 0.001), (2, '0.1%-1%', 0.001, 0.01), (3, '1%-5%', 0.01, 0.05), (4, '5%-10%', 0.05, 0.1),
             (5, '10%-25%', 0.1, 0.25), (6, '>=25%', 0.25, 2)) bins(bin_order, risk_bin, low, high)
JOIN labelled_scores ON score >= low AND score < high WHERE period = 'all' AND variant <> 'raw' GROUP BY ALL
