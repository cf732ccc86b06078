SELECT pr_key, workstation_id, item_id, unit_cost, cdc_start_lsn
FROM stock_log
WHERE cdc_operation IN (1, 2) OR ('0x0' || right(cdc_update_mask, 2))::INTEGER & (1 + 2 + 4 + 16) != 0
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
