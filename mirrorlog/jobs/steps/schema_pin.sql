SELECT cdc_start_lsn, cdc_end_lsn, cdc_seqval, cdc_operation, cdc_update_mask,
       * EXCLUDE (cdc_end_lsn, cdc_start_lsn, cdc_seqval, cdc_operation, cdc_update_mask)
FROM ledger_stored
