SELECT * FROM bill_base
WHERE pr_key NOT IN (SELECT pr_key FROM bill_log WHERE cdc_start_lsn > '0001ff38000000000000')
