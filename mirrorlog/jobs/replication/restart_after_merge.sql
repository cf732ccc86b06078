SELECT * EXCLUDE (cdc_end_lsn),
       if(cdc_start_lsn > '00020000000000000000', TIMESTAMP '2024-02-03', TIMESTAMP '2024-02-01') AS sync_time,
       sync_time::DATE AS sync_date
FROM ledger
