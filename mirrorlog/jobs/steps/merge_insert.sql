SELECT * FROM bills
WHERE cdc_start_lsn > '0001ff38000000000000' AND pr_key NOT IN (SELECT pr_key FROM bill_base)
