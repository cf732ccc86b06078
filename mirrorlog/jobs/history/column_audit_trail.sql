WITH cells AS (
    SELECT pr_key, cdc_start_lsn, cdc_seqval, cdc_operation,
           unnest(['tran_date', 'status', 'total_amount', 'card_token', 'note']) AS column_name,
           unnest([tran_date::VARCHAR, status, total_amount::VARCHAR, card_token, note]) AS exact,
           unnest([strftime(tran_date, '%Y-%m-%d %H:%M:%S'), status, total_amount::VARCHAR, card_token, note]) AS shown
    FROM (FROM bill_base UNION ALL FROM bill_log WHERE cdc_start_lsn > '0001ff38000000000000')
)
SELECT pr_key, cdc_start_lsn, cdc_seqval, cdc_operation, column_name,
       lag(shown) OVER cell AS old_value, shown AS new_value
FROM cells
WINDOW cell AS (PARTITION BY pr_key, column_name ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
QUALIFY cdc_operation != 1 AND row_number() OVER cell > 1 AND exact IS DISTINCT FROM lag(exact) OVER cell
