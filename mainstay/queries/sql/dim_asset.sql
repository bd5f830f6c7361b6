-- uses: stage_assets
SELECT source_object_id, asset_id, install_date::TIMESTAMP AS installation_date,
       if(material IN ('UNKNOWN', 'UNK', 'N/A'), NULL, material) AS material, material_group,
       if(pipe_size_mm > 0, pipe_size_mm, NULL) AS pipe_size, if(length_m > 0, length_m, NULL) AS length_m,
       pressure_zone, criticality, benchmark_condition_score, status,
       count(asset_id) OVER (PARTITION BY asset_id) = 1 AS asset_id_unique,
       asset_id_unique AND install_date IS NOT NULL AS model_asset_eligible
FROM stage_assets
