WITH labelled AS (
    SELECT project_id, round(length_ft, 6) AS length_ft,
        coalesce(nullif(maintenance, ''), 'Unknown') AS maintainer,
        coalesce(nullif(material, ''), 'UNK') AS material
    FROM $pipe_length_by_attributes WHERE network = 'sani'
), pooled AS (
    SELECT project_id,
        first(maintainer ORDER BY group_count DESC, maintainer) AS sani_primary_maintainer,
        first(material ORDER BY length_ft DESC, material) AS sani_primary_material
    FROM (SELECT *, count(*) OVER (PARTITION BY project_id, maintainer) AS group_count FROM labelled)
    GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.sani_primary_maintainer, p.sani_primary_maintainer)
        AS sani_primary_maintainer,
    if(project_id IS NULL, b.sani_primary_material, p.sani_primary_material)
        AS sani_primary_material
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
