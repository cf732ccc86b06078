WITH entries AS (
    SELECT *, CASE WHEN cdc_start_lsn = repeat('0', 20) THEN 1
                   WHEN cdc_start_lsn <= '00020000000000000000' THEN 2 ELSE 3 END AS written_in
    FROM (
        SELECT 'outlets.SALE' AS target_name, pr_key AS key_no, '' AS key_code, modified_at, COLUMNS('^cdc_')
        FROM (FROM bill_base UNION ALL FROM bill_log)
        UNION ALL
        SELECT 'outlets.ITEM', workstation_id, item_id, modified_at, COLUMNS('^cdc_')
        FROM (FROM menu_base UNION ALL FROM menu_log)
        UNION ALL
        SELECT 'books.ITEM', pr_key, '', modified_at, COLUMNS('^cdc_') FROM stock_log
    )
),
visible AS (
    SELECT * FROM entries JOIN (VALUES (1), (2), (3)) AS runs (run_no) ON written_in <= run_no
    QUALIFY row_number() OVER (
        PARTITION BY run_no, target_name, key_no, key_code, if(key_no IS NULL OR key_code IS NULL, written_in, 0)
        ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
)
SELECT run_no, target_name, DATE '2024-01-31' + written_in AS sync_date, count(*) AS row_count,
       max(modified_at) AS last_modified, max(cdc_start_lsn) AS last_lsn
FROM visible GROUP BY ALL
