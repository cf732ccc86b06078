SELECT *, TIMESTAMP '2024-02-02' AS sync_time, sync_time::DATE AS sync_date
FROM stock_log WHERE cdc_start_lsn <= (FROM acc_end)
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
