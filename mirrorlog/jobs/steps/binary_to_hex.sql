SELECT cdc_start_lsn, cdc_seqval, cdc_operation::INTEGER AS cdc_operation, cdc_update_mask,
       * EXCLUDE (cdc_start_lsn, cdc_seqval, cdc_operation, cdc_update_mask)
FROM menu_stored
