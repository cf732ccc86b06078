SELECT *, TIMESTAMP '2024-02-01' AS sync_time, sync_time::DATE AS sync_date, (FROM pos_end) AS saved_lsn
FROM bill_base
