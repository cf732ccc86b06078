SELECT * EXCLUDE (cdc_seqval, cdc_operation, cdc_update_mask),
       if(cdc_start_lsn = repeat('0', 20), 'snapshot', 'log') AS origin
FROM lines
