WITH agreeing AS (
    SELECT pr_key, cdc_start_lsn, cdc_seqval, cdc_operation FROM line_log
    WHERE cdc_operation = 1 AND pr_key NOT IN (SELECT pr_key FROM line_base)
    UNION ALL
    SELECT pr_key, c.cdc_start_lsn, c.cdc_seqval, c.cdc_operation FROM line_log c JOIN line_base s USING (pr_key)
    WHERE c.cdc_operation != 1
      AND (c.fr_key, c.workstation_id, c.item_id, c.quantity, c.unit_price, c.discount_rate, c.amount, c.status,
           c.note, c.modified_at)
          IS NOT DISTINCT FROM
          (s.fr_key, s.workstation_id, s.item_id, s.quantity, s.unit_price, s.discount_rate, s.amount, s.status,
           s.note, s.modified_at)
)
SELECT pr_key, cdc_start_lsn AS expected_lsn, pr_key IN (SELECT pr_key FROM line_base) AS in_snapshot,
       CASE WHEN agreeing.cdc_seqval IS NOT NULL THEN 'exact'
            WHEN pr_key IN (SELECT pr_key FROM agreeing WHERE cdc_start_lsn > '0001ff38000000000000') THEN 'ahead'
            ELSE 'conflict'
       END AS verdict
FROM line_log LEFT JOIN agreeing USING (pr_key, cdc_start_lsn, cdc_seqval, cdc_operation)
WHERE cdc_start_lsn <= '0001ff38000000000000'
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1
