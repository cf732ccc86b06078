WITH key_values (table_name, key_columns, holders, has_null) AS (
    SELECT 'sale_snapshot', 'pr_key', count(*), pr_key IS NULL FROM bill_base GROUP BY pr_key
    UNION ALL
    SELECT 'sale_snapshot', 'workstation_id,tran_date', count(*), workstation_id IS NULL OR tran_date IS NULL
    FROM bill_base GROUP BY workstation_id, tran_date
    UNION ALL
    SELECT 'sale_detail_snapshot', 'pr_key', count(*), pr_key IS NULL FROM line_base GROUP BY pr_key
    UNION ALL
    SELECT 'sale_detail_snapshot', 'fr_key,item_id', count(*), fr_key IS NULL OR item_id IS NULL
    FROM line_base GROUP BY fr_key, item_id
    UNION ALL
    SELECT 'menu_item_snapshot', 'item_id', count(*), item_id IS NULL FROM menu_base GROUP BY item_id
    UNION ALL
    SELECT 'menu_item_snapshot', 'item_id,workstation_id', count(*), item_id IS NULL OR workstation_id IS NULL
    FROM menu_base GROUP BY item_id, workstation_id
),
candidates (table_name, key_columns) AS (
    VALUES ('sale_snapshot', 'pr_key'), ('sale_snapshot', 'workstation_id,tran_date'),
           ('sale_detail_snapshot', 'pr_key'), ('sale_detail_snapshot', 'fr_key,item_id'),
           ('menu_item_snapshot', 'item_id'), ('menu_item_snapshot', 'item_id,workstation_id')
)
SELECT table_name, key_columns, coalesce(sum(holders), 0)::BIGINT AS distinct_rows, count(holders) AS distinct_keys,
       count(*) FILTER (holders > 1) AS clashing_keys, sum(if(has_null, holders, 0))::BIGINT AS null_key_rows,
       clashing_keys = 0 AND null_key_rows = 0 AS is_safe
FROM candidates LEFT JOIN key_values USING (table_name, key_columns) GROUP BY table_name, key_columns
