-- Every cell of both sources, untouched, cleaned, and read as a number and as a date.
WITH cells AS (
    SELECT 'water_mains' AS table_name, *
    FROM water_mains UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE source_object_id)))
    UNION ALL
    SELECT 'water_breaks', *
    FROM water_breaks UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE source_object_id)))
)
SELECT *,
       nullif(regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS cleaned,
       CASE WHEN cleaned ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(TRY_CAST(cleaned AS DOUBLE))
            THEN TRY_CAST(cleaned AS DOUBLE) END AS number,
       CASE WHEN upper(cleaned) ~ '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d? [AP]M' AND cleaned NOT LIKE '%/0000 %'
            THEN try_strptime(upper(cleaned), '%m/%d/%Y %I:%M:%S %p') END AS moment,
       CASE WHEN field LIKE '%\_date' ESCAPE '\' THEN 'date'
            WHEN field IN ('pipe_size', 'criticality', 'condition_score', 'length_m', 'asset_depth_m',
                           'frost_depth_m', 'asset_size_reported', 'reported_installation_year', 'x', 'y')
            THEN 'number' ELSE 'text' END AS kind
FROM cells
