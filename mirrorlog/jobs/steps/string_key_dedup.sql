SELECT item_id AS item_key, workstation_id::VARCHAR AS workstation_key, item_name, unit_price,
       cdc_start_lsn, cdc_seqval, cdc_operation
FROM menu_log
QUALIFY row_number() OVER (
    PARTITION BY item_id, workstation_id ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1
