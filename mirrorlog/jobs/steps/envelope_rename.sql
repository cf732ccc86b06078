SELECT * RENAME (raw_start_lsn AS cdc_start_lsn, raw_end_lsn AS cdc_end_lsn, raw_seqval AS cdc_seqval,
                 raw_operation AS cdc_operation, raw_update_mask AS cdc_update_mask)
FROM ledger_changes
