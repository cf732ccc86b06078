WITH outcome AS (
    SELECT coalesce(max(lower(hex(min_lsn))), repeat('0', 20)) AS oldest,
           CASE WHEN oldest <= '0001ff38000000000000' THEN 'merge'
                WHEN oldest <= '00020080000000000000' THEN 'reload' ELSE 'stopped' END AS sync_mode,
           if(sync_mode = 'reload', '00020080000000000000', '0001ff38000000000000') AS start_lsn,
           if(sync_mode = 'stopped', start_lsn, greatest(start_lsn, (FROM pos_end))) AS saved_lsn
    FROM capture_instances WHERE connection_id = 'pos' AND capture_instance = 'dbo_SALE'
),
entries AS (
    FROM bill_base WHERE (SELECT sync_mode != 'reload' FROM outcome)
    UNION ALL
    SELECT * REPLACE (lower(hex(card_token)) AS card_token), repeat('0', 20), repeat('0', 20), 2, '00'
    FROM sale_extract WHERE (SELECT sync_mode = 'reload' FROM outcome)
    UNION ALL
    SELECT bill_log.* FROM bill_log JOIN outcome ON cdc_start_lsn > start_lsn AND cdc_start_lsn <= saved_lsn
)
SELECT entries.* EXCLUDE (cdc_seqval, cdc_operation, cdc_update_mask), sync_mode, saved_lsn
FROM entries, outcome
QUALIFY row_number() OVER (
    PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
) = 1 AND cdc_operation != 1
