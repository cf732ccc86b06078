SELECT item_id, workstation_id, item_name, unit_price, is_active, cdc_start_lsn, cdc_seqval, cdc_operation,
       lead(cdc_start_lsn) OVER item AS to_lsn, to_lsn IS NULL AS is_current
FROM menu_log WHERE item_id IS NOT NULL AND workstation_id IS NOT NULL
WINDOW item AS (PARTITION BY item_id, workstation_id ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation)
QUALIFY cdc_operation != 1
