WITH images AS (
    SELECT *, (voucher_id, sale_key, workstation_id, tran_date, account_id, amount, description, modified_at) AS image
    FROM ledger_log
),
compared AS (
    SELECT pr_key_ledger, cdc_start_lsn, cdc_seqval, cdc_operation, image,
           list(cdc_operation) OVER (PARTITION BY pr_key_ledger, cdc_start_lsn, cdc_seqval) AS operations,
           lag(if(cdc_operation IN (2, 4), image, NULL) IGNORE NULLS)
               OVER (PARTITION BY pr_key_ledger ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation) AS written
    FROM images
)
SELECT * EXCLUDE (image, operations, written)
FROM (
    SELECT *, 'no_after_image' AS fault FROM compared WHERE cdc_operation = 3 AND NOT list_contains(operations, 4)
    UNION ALL
    SELECT *, 'no_before_image' FROM compared WHERE cdc_operation = 4 AND NOT list_contains(operations, 3)
    UNION ALL
    SELECT *, 'no_earlier_image' FROM compared WHERE cdc_operation IN (1, 3) AND written IS NULL
    UNION ALL
    SELECT *, 'image_differs' FROM compared
    WHERE cdc_operation IN (1, 3) AND written IS NOT NULL AND written IS DISTINCT FROM image
)
