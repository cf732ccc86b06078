WITH lagging_bills AS (
    SELECT pr_key FROM (FROM bill_base UNION ALL FROM bill_log WHERE cdc_start_lsn <= '00020080000000000000')
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
)
SELECT l.pr_key AS line_key, fr_key, amount,
       CASE WHEN fr_key IS NULL THEN 'null_key'
            WHEN fr_key IN (SELECT pr_key FROM bills) THEN 'lagging'
            WHEN fr_key IN (SELECT pr_key FROM bill_log) THEN 'deleted'
            ELSE 'never_seen'
       END AS reason
FROM lines l ANTI JOIN lagging_bills b ON l.fr_key = b.pr_key
