WITH requests AS (
    SELECT card_token FROM bill_log
    WHERE cdc_operation = 1 AND cdc_start_lsn <= '00020080000000000000' AND card_token != ''
),
stored AS (
    SELECT *, (card_token IN (FROM requests)) IS TRUE AS is_erased
    FROM (SELECT 'replica' AS stored_in, * FROM bills UNION ALL SELECT 'archive', * FROM bill_log)
)
SELECT * EXCLUDE (cdc_update_mask) REPLACE (
    if(is_erased, NULL, gift_code) AS gift_code, if(is_erased, NULL, card_token) AS card_token,
    if(is_erased, NULL, note) AS note
)
FROM stored
