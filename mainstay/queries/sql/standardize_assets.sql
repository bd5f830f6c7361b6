-- uses: mains_parsed
SELECT * REPLACE (
           CASE WHEN pipe_size > 0 THEN pipe_size END AS pipe_size,
           CASE WHEN length_m > 0 THEN length_m END AS length_m,
           CASE WHEN material NOT IN ('XXX', 'UNKNOWN', 'UNK', 'N/A') THEN material END AS material,
           nullif(criticality, -1) AS criticality, nullif(condition_score, -1) AS condition_score),
       coalesce(mains_parsed.pipe_size <= 0, false) AS invalid_pipe_size,
       NOT invalid_primary_key AND installation_date IS NOT NULL AS model_asset_eligible
FROM mains_parsed
