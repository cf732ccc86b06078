WITH wanted AS (
    SELECT * FROM (FROM line_base UNION ALL FROM line_log WHERE cdc_start_lsn <= '00020000000000000000')
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
faulty AS (
    SELECT * FROM line_log WHERE cdc_start_lsn > '00020000000000000000' AND cdc_start_lsn <= '00020010000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
)
SELECT * EXCLUDE (cdc_start_lsn, cdc_seqval, cdc_operation, cdc_update_mask, operation),
       operation::BIGINT AS cdc_operation,
       pr_key IN (SELECT pr_key FROM line_log WHERE cdc_start_lsn > '00020010000000000000') AS changed_since
FROM (
    SELECT wanted.*, if(faulty.cdc_operation = 1, 2, 4) AS operation FROM wanted JOIN faulty USING (pr_key)
    UNION ALL
    SELECT *, 1 FROM faulty ANTI JOIN wanted USING (pr_key) WHERE cdc_operation != 1
)
