-- The break log's cells without their outer white space.
SELECT source_object_id,
       nullif(regexp_replace(COLUMNS(* EXCLUDE source_object_id), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
FROM water_breaks
