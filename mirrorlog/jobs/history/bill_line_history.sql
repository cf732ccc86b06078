WITH entries AS (
    SELECT * FROM (
        SELECT 'bill' AS kind, * FROM (FROM bill_base UNION ALL FROM bill_log)
        UNION ALL BY NAME
        SELECT 'line' AS kind, * FROM (FROM line_base UNION ALL FROM line_log)
    )
    WHERE cdc_start_lsn = repeat('0', 20) OR cdc_start_lsn > '0001ff38000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY kind, pr_key, cdc_start_lsn
        ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
),
versions AS (
    SELECT *, lead(cdc_start_lsn) OVER (PARTITION BY kind, pr_key ORDER BY cdc_start_lsn) AS until
    FROM entries QUALIFY cdc_operation != 1
)
SELECT l.pr_key AS line_key, b.pr_key AS bill_key,
       greatest(l.cdc_start_lsn, b.cdc_start_lsn) AS from_lsn, least(l.until, b.until) AS to_lsn,
       l.amount, b.status AS bill_status, b.total_amount
FROM versions l JOIN versions b ON l.kind = 'line' AND b.kind = 'bill' AND l.fr_key = b.pr_key
WHERE to_lsn IS NULL OR from_lsn < to_lsn
