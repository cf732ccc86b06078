SELECT feed, row_key, cdc_start_lsn, cdc_seqval, cdc_operation,
       CASE WHEN lag(cdc_operation, 1, 1) OVER history != 1 THEN if(cdc_operation = 2, 'insert_of_live', NULL)
            WHEN cdc_operation = 1 THEN 'delete_of_absent'
            WHEN cdc_operation != 2 THEN 'update_of_absent'
       END AS fault,
       lag(cdc_start_lsn) OVER history AS previous_lsn
FROM all_log WHERE connection_id = 'acc'
WINDOW history AS (PARTITION BY feed, row_key ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
QUALIFY fault IS NOT NULL
