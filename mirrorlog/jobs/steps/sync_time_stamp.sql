SELECT *, TIMESTAMP '2024-02-01' AS sync_time FROM stock_stored
