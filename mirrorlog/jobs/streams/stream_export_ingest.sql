SELECT area_id, dinner_table_id, workstation_id, caption, seats, status, min_spend,
       cdc_start_lsn, cdc_seqval, cdc_operation
FROM dining_tables
