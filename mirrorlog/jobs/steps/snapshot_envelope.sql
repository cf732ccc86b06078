SELECT * REPLACE (lower(hex(card_token)) AS card_token),
       repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
       2::BIGINT AS cdc_operation, '00' AS cdc_update_mask
FROM sale_snapshot
