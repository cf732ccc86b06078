SELECT *, TIMESTAMP '2024-02-02' AS sync_time
FROM bill_stored
WHERE cdc_start_lsn > '0001ff38000000000000' AND cdc_start_lsn <= '00020000000000000000'
