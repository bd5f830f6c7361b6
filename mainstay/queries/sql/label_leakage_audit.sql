-- uses: survival_dataset_build
SELECT year(as_of_date)::INT AS snapshot_year, split, count(*) AS row_count, count(next_break_date) AS observed_count,
       count(*) FILTER (year(next_break_date) IN (2022, 2023)) AS labels_in_validation,
       count(*) FILTER (year(next_break_date) >= 2024) AS labels_in_test,
       avg((year(next_break_date) >= if(split = 'train', 2022, 2024))::INT) AS leaked_share
FROM survival_dataset_build WHERE split <> 'test' GROUP BY ALL
