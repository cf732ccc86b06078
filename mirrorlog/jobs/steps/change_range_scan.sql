SELECT * FROM line_stored
WHERE cdc_start_lsn > '0001ff38000000000000' AND cdc_start_lsn <= (FROM pos_end)
