-- uses: score_and_prioritize
SELECT bin_order, risk_bin, count(asset_id) AS pipes
FROM (VALUES (1, '<0.1%', 0, 0.001), (2, '0.1%-1%', 0.001, 0.01), (3, '1%-5%', 0.01, 0.05), (4, '5%-10%', 0.05, 0.1),
             (5, '10%-25%', 0.1, 0.25), (6, '>=25%', 0.25, 2)) bins(bin_order, risk_bin, low, high)
LEFT JOIN score_and_prioritize ON risk_12m >= low AND risk_12m < high GROUP BY ALL
