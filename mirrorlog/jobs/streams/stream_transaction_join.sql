SELECT l.cdc_start_lsn, l.pr_key AS line_key, l.cdc_seqval AS line_seqval,
       l.cdc_operation::INTEGER AS line_operation, l.amount,
       b.pr_key AS bill_key, b.cdc_seqval AS bill_seqval, b.cdc_operation::INTEGER AS bill_operation,
       b.status AS bill_status, b.total_amount
FROM line_log l JOIN bill_log b ON l.cdc_start_lsn = b.cdc_start_lsn AND l.fr_key = b.pr_key
