SELECT field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
                       WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       ELSE lower(field.type)
       END AS json_type,
       count(*) AS line_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       field.key IN ('__$start_lsn', '__$seqval', '__$operation', '__$update_mask', 'area_id', 'dinner_table_id',
                     'workstation_id', 'caption', 'seats', 'status') AS is_declared
FROM export_objects, LATERAL json_each(doc) AS field
GROUP BY ALL
