-- uses: dim_asset, fact_failure
SELECT material_group, count(*) AS pipes, sum(n)::BIGINT AS breaks, count(*) FILTER (n > 0) AS broken_pipes,
       count(*) FILTER (n > 1) AS repeat_pipes, broken_pipes / pipes AS share_broken,
       repeat_pipes / nullif(broken_pipes, 0) AS share_repeating
FROM (SELECT material_group,
             (SELECT count(*) FROM fact_failure WHERE reliable_event AND matched_asset_id = asset_id) AS n
      FROM dim_asset WHERE model_asset_eligible)
GROUP BY material_group
