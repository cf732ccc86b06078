-- Named subqueries that the statement of every job may use.
-- `*_stored` is a normalised feed with its copies, `*_log` has each change once, `*_base` is a snapshot at
-- position zero with each row once, and `bills`, `lines`, `ledger`, `stock` and `recipes` are current rows.
WITH
bill_stored AS (
    SELECT * EXCLUDE (raw_start_lsn, raw_seqval, raw_operation, raw_update_mask)
             REPLACE (lower(hex(card_token)) AS card_token),
           lower(hex(raw_start_lsn)) AS cdc_start_lsn, lower(hex(raw_seqval)) AS cdc_seqval,
           raw_operation::BIGINT AS cdc_operation, lower(hex(raw_update_mask)) AS cdc_update_mask
    FROM sale_changes
),
bill_log AS (SELECT DISTINCT * FROM bill_stored),
bill_base AS (
    SELECT DISTINCT * REPLACE (lower(hex(card_token)) AS card_token),
           repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
           2::BIGINT AS cdc_operation, '00' AS cdc_update_mask
    FROM sale_snapshot
),
bills AS (
    SELECT * FROM (FROM bill_base UNION ALL FROM bill_log)
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
line_stored AS (
    SELECT * EXCLUDE (raw_start_lsn, raw_seqval, raw_operation, raw_update_mask),
           lower(hex(raw_start_lsn)) AS cdc_start_lsn, lower(hex(raw_seqval)) AS cdc_seqval,
           raw_operation::BIGINT AS cdc_operation, lower(hex(raw_update_mask)) AS cdc_update_mask
    FROM sale_detail_changes
),
line_log AS (SELECT DISTINCT * FROM line_stored),
line_base AS (
    SELECT DISTINCT *,
           repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
           2::BIGINT AS cdc_operation, '00' AS cdc_update_mask
    FROM sale_detail_snapshot
),
lines AS (
    SELECT * FROM (FROM line_base UNION ALL FROM line_log)
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
menu_stored AS (
    SELECT * EXCLUDE (raw_start_lsn, raw_seqval, raw_operation, raw_update_mask)
             REPLACE (lower(hex(thumbnail)) AS thumbnail),
           lower(hex(raw_start_lsn)) AS cdc_start_lsn, lower(hex(raw_seqval)) AS cdc_seqval,
           raw_operation::BIGINT AS cdc_operation, lower(hex(raw_update_mask)) AS cdc_update_mask
    FROM menu_item_changes
),
menu_log AS (SELECT DISTINCT * FROM menu_stored),
menu_base AS (
    SELECT DISTINCT * REPLACE (lower(hex(thumbnail)) AS thumbnail),
           repeat('0', 20) AS cdc_start_lsn, repeat('0', 20) AS cdc_seqval,
           2::BIGINT AS cdc_operation, '00' AS cdc_update_mask
    FROM menu_item_snapshot
),
ledger_stored AS (
    SELECT * EXCLUDE (raw_end_lsn, raw_start_lsn, raw_seqval, raw_operation, raw_update_mask),
           lower(hex(raw_end_lsn)) AS cdc_end_lsn,
           lower(hex(raw_start_lsn)) AS cdc_start_lsn, lower(hex(raw_seqval)) AS cdc_seqval,
           raw_operation::BIGINT AS cdc_operation, lower(hex(raw_update_mask)) AS cdc_update_mask
    FROM ledger_changes
),
ledger_log AS (SELECT DISTINCT * FROM ledger_stored),
ledger AS (
    SELECT * FROM ledger_log
    QUALIFY row_number() OVER (
        PARTITION BY pr_key_ledger ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
stock_stored AS (
    SELECT * EXCLUDE (raw_start_lsn, raw_seqval, raw_operation, raw_update_mask),
           lower(hex(raw_start_lsn)) AS cdc_start_lsn, lower(hex(raw_seqval)) AS cdc_seqval,
           raw_operation::BIGINT AS cdc_operation, lower(hex(raw_update_mask)) AS cdc_update_mask
    FROM stock_changes
),
stock_log AS (SELECT DISTINCT * FROM stock_stored),
stock AS (
    SELECT * FROM stock_log
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
recipe_stored AS (
    SELECT * EXCLUDE (raw_start_lsn, raw_seqval, raw_operation, raw_update_mask),
           lower(hex(raw_start_lsn)) AS cdc_start_lsn, lower(hex(raw_seqval)) AS cdc_seqval,
           raw_operation::BIGINT AS cdc_operation, lower(hex(raw_update_mask)) AS cdc_update_mask
    FROM bom_changes
),
recipe_log AS (SELECT DISTINCT * FROM recipe_stored),
recipes AS (
    SELECT * FROM recipe_log
    QUALIFY row_number() OVER (
        PARTITION BY pr_key ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1 AND cdc_operation != 1
),
commits AS (
    SELECT connection_id, lower(hex(start_lsn)) AS cdc_start_lsn,
           tran_begin_time AS begin_time, tran_end_time AS commit_time
    FROM log_commits
),
pos_commits AS (SELECT cdc_start_lsn, commit_time FROM commits WHERE connection_id = 'pos'),
acc_commits AS (SELECT cdc_start_lsn, commit_time FROM commits WHERE connection_id = 'acc'),
pos_end AS (SELECT coalesce(max(cdc_start_lsn), repeat('0', 20)) AS log_end FROM pos_commits),
acc_end AS (SELECT coalesce(max(cdc_start_lsn), repeat('0', 20)) AS log_end FROM acc_commits),
log_ends AS (SELECT 'pos' AS connection_id, * FROM pos_end UNION ALL SELECT 'acc', * FROM acc_end),
feeds (feed, connection_id, source_table, is_busy) AS (
    VALUES ('sale_changes', 'pos', 'dbo.SALE', true),
           ('sale_detail_changes', 'pos', 'dbo.SALE_DETAIL', true),
           ('menu_item_changes', 'pos', 'dbo.MENU_ITEM', false),
           ('ledger_changes', 'acc', 'dbo.LEDGER', false),
           ('stock_changes', 'acc', 'dbo.STOCK', true),
           ('bom_changes', 'acc', 'dbo.BOM', false)
),
all_stored AS (
    SELECT feed, coalesce(pr_key, pr_key_ledger) AS row_key, workstation_id, modified_at,
           cdc_start_lsn, cdc_seqval, cdc_operation, cdc_update_mask
    FROM (
        SELECT 'sale_changes' AS feed, * FROM bill_stored
        UNION ALL BY NAME SELECT 'sale_detail_changes' AS feed, * FROM line_stored
        UNION ALL BY NAME SELECT 'menu_item_changes' AS feed, * FROM menu_stored
        UNION ALL BY NAME SELECT 'ledger_changes' AS feed, * FROM ledger_stored
        UNION ALL BY NAME SELECT 'stock_changes' AS feed, * FROM stock_stored
        UNION ALL BY NAME SELECT 'bom_changes' AS feed, * FROM recipe_stored
    )
),
all_log AS (
    SELECT DISTINCT * FROM all_stored JOIN feeds USING (feed) LEFT JOIN commits USING (connection_id, cdc_start_lsn)
),
export_objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS doc
    FROM dinner_table_export
),
export_fields AS (
    SELECT *,
           if(json_type(doc, '/__$start_lsn') = 'VARCHAR', doc ->> '/__$start_lsn', NULL) AS cdc_start_lsn,
           if(json_type(doc, '/__$seqval') = 'VARCHAR', doc ->> '/__$seqval', NULL) AS cdc_seqval,
           if(json_type(doc, '/area_id') = 'VARCHAR', doc ->> '/area_id', NULL) AS area_id,
           if(json_type(doc, '/dinner_table_id') = 'VARCHAR', doc ->> '/dinner_table_id', NULL) AS dinner_table_id,
           if(json_type(doc, '/caption') = 'VARCHAR', doc ->> '/caption', NULL) AS caption,
           if(json_type(doc, '/status') = 'VARCHAR', doc ->> '/status', NULL) AS status,
           CASE WHEN json_type(doc, '/__$operation') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '/__$operation' AS BIGINT) END AS cdc_operation,
           CASE WHEN json_type(doc, '/workstation_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '/workstation_id' AS BIGINT) END AS workstation_id,
           CASE WHEN json_type(doc, '/seats') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '/seats' AS INTEGER) END AS seats,
           CASE WHEN json_type(doc, '/min_spend') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '/min_spend' AS DOUBLE) END AS min_spend
    FROM export_objects
),
export_lines AS (
    SELECT * REPLACE (lower(cdc_start_lsn) AS cdc_start_lsn, lower(cdc_seqval) AS cdc_seqval),
           CASE WHEN replace(coalesce(line_text, ''), ' ', '') = '' THEN 'blank'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN regexp_full_match(cdc_start_lsn || '-' || cdc_seqval, '(?i)[0-9a-f]{20}-[0-9a-f]{20}')
                     IS NOT TRUE THEN 'bad_position'
                WHEN (cdc_operation BETWEEN 1 AND 4) IS NOT TRUE THEN 'bad_operation'
                WHEN area_id IS NULL OR dinner_table_id IS NULL OR workstation_id IS NULL THEN 'bad_key'
                WHEN (seats IS NULL AND json_type(doc, '/seats') != 'NULL')
                  OR (caption IS NULL AND json_type(doc, '/caption') != 'NULL')
                  OR (status IS NULL AND json_type(doc, '/status') != 'NULL') THEN 'bad_type'
           END AS reason
    FROM export_fields
),
valid_lines AS (SELECT * FROM export_lines WHERE reason IS NULL),
dining_tables AS (
    SELECT * FROM valid_lines
    QUALIFY row_number() OVER (
        PARTITION BY area_id, dinner_table_id, workstation_id
        ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC, line_text DESC
    ) = 1 AND cdc_operation != 1
)
