SELECT feed, row_key, workstation_id, modified_at, cdc_start_lsn, cdc_seqval, cdc_operation
FROM all_log WHERE connection_id = 'acc'
QUALIFY row_number() OVER (
    PARTITION BY feed, row_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
