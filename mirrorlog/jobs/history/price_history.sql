WITH turns AS (
    SELECT * FROM (FROM menu_base UNION ALL FROM menu_log WHERE cdc_start_lsn > '0001ff38000000000000')
    WHERE item_id IS NOT NULL AND workstation_id IS NOT NULL
    WINDOW item AS (PARTITION BY item_id, workstation_id ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
    QUALIFY cdc_operation = 1 OR lag(cdc_operation, 1, 1) OVER item = 1
         OR unit_price IS DISTINCT FROM lag(unit_price) OVER item
)
SELECT item_id, workstation_id, count(*) FILTER (cdc_operation != 1) OVER item AS period_no, unit_price,
       cdc_start_lsn AS from_lsn, lead(cdc_start_lsn) OVER item AS to_lsn
FROM turns
WINDOW item AS (PARTITION BY item_id, workstation_id ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
QUALIFY cdc_operation != 1
