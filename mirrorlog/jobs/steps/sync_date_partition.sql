SELECT * REPLACE (lower(hex(thumbnail)) AS thumbnail),
       repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
       2::BIGINT AS cdc_operation, '00' AS cdc_update_mask,
       TIMESTAMP '2024-02-01' AS sync_time, sync_time::DATE AS sync_date
FROM menu_item_snapshot
