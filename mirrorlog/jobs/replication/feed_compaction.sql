SELECT * FROM stock_log WHERE cdc_start_lsn > '00020080000000000000'
UNION ALL
SELECT * FROM stock_log WHERE cdc_start_lsn <= '00020080000000000000'
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
