WITH paid AS (
    SELECT pr_key AS bill_key, min(lsn) AS paid_lsn
    FROM (
        SELECT pr_key, cdc_start_lsn AS lsn FROM bill_log WHERE cdc_operation != 1 AND status = 'paid'
        UNION ALL
        SELECT pr_key, '0001ff38000000000000' FROM bill_base WHERE status = 'paid'
    )
    GROUP BY pr_key
)
SELECT bill_key, paid_lsn, count(*) AS edit_count, count(*) FILTER (cdc_operation = 1) AS delete_count,
       count(DISTINCT pr_key) AS line_count, max(cdc_start_lsn) AS last_edit_lsn
FROM paid JOIN line_log ON fr_key = bill_key AND cdc_start_lsn > paid_lsn
GROUP BY ALL
