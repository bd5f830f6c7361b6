-- uses: post_repair_survival_build
WITH steps AS (
    SELECT least(past_break_count, 5) AS breaks_so_far, duration_days, count(*) AS leaving,
           count(*) FILTER (event_observed) AS breaks
    FROM post_repair_survival_build GROUP BY ALL
), followed AS (
    SELECT *, sum(leaving) OVER (PARTITION BY breaks_so_far ORDER BY duration_days DESC) AS n FROM steps
), products AS (
    SELECT breaks_so_far, days, sum(leaving)::BIGINT AS row_count,
           sum(if(duration_days <= days, breaks, 0))::BIGINT AS break_count,
           sum(if(duration_days > days, leaving, 0))::BIGINT AS at_risk,
           product(if(duration_days <= days, 1 - breaks / n, 1)) AS sound,
           sum(if(duration_days <= days AND breaks < n, breaks / (n * (n - breaks)), 0)) AS greenwood
    FROM (SELECT *, unnest([30, 90, 182, 365, 730, 1095, 1826]) AS days FROM followed) GROUP BY ALL
)
SELECT * EXCLUDE (sound, greenwood), 1 - sound AS break_probability, sound * sqrt(greenwood) AS standard_error
FROM products
