WITH per_key AS (
    SELECT *, count(*) OVER (PARTITION BY pr_key) AS change_count,
           first(cdc_operation)
               OVER (PARTITION BY pr_key ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation) != 2 AS existed
    FROM line_log
    WHERE cdc_start_lsn > '0001ff38000000000000' AND cdc_start_lsn <= '00020080000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
)
SELECT * EXCLUDE (cdc_start_lsn, cdc_seqval, cdc_operation, cdc_update_mask, change_count, existed),
       CASE WHEN NOT existed THEN 2 WHEN cdc_operation = 1 THEN 1 ELSE 4 END AS net_operation,
       cdc_start_lsn AS last_lsn, change_count
FROM per_key WHERE existed OR cdc_operation != 1
