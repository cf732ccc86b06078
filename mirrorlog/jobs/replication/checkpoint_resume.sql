SELECT *,
       CASE WHEN cdc_start_lsn > '00020080000000000000' THEN TIMESTAMP '2024-02-04'
            WHEN cdc_start_lsn > '00020000000000000000' THEN TIMESTAMP '2024-02-03'
            WHEN cdc_start_lsn > '0001ff38000000000000' THEN TIMESTAMP '2024-02-02'
            ELSE TIMESTAMP '2024-02-01'
       END AS sync_time,
       sync_time::DATE AS sync_date
FROM (FROM bill_base UNION ALL FROM bill_log WHERE cdc_start_lsn > '0001ff38000000000000')
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
