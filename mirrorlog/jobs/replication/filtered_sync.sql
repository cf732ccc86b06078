SELECT pr_key, workstation_id, tran_date, channel, guests, total_amount, cdc_start_lsn
FROM bills WHERE status = 'paid'
