-- uses: dq_failing_rows
SELECT test_id, if(test_id = 'T09', 'warn', 'error') AS severity, count(n) AS failing_rows,
       CASE WHEN count(n) = 0 THEN 'PASS' WHEN test_id = 'T09' THEN 'WARNING' ELSE 'FAIL' END AS status
FROM (SELECT printf('T%02d', range) AS test_id FROM range(1, 15)) LEFT JOIN dq_failing_rows USING (test_id)
GROUP BY test_id
