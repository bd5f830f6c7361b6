-- uses: source_cells
SELECT table_name, field, count(*) - count(cleaned) AS blank_count, count(cleaned) - count(moment) AS parse_failures,
       count(moment) AS parsed_count, min(moment) AS min_date, max(moment) AS max_date,
       count(*) FILTER (day(moment) > 12) AS month_first_evidence
FROM source_cells WHERE kind = 'date' GROUP BY ALL
