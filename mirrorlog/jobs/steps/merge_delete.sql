WITH winners AS (
    SELECT * FROM bill_log WHERE cdc_start_lsn > '0001ff38000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
)
SELECT * FROM bill_base WHERE pr_key NOT IN (SELECT pr_key FROM winners WHERE cdc_operation = 1)
