WITH ordered AS (
    SELECT * FROM line_log WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY pr_key ORDER BY cdc_start_lsn, cdc_seqval) = 1
),
menu AS (
    SELECT * FROM (FROM menu_base UNION ALL FROM menu_log)
    QUALIFY row_number() OVER (
        PARTITION BY item_id, workstation_id, cdc_start_lsn
        ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
)
SELECT l.pr_key, l.workstation_id, l.item_id, l.unit_price, coalesce(m.cdc_operation != 1, false) AS is_listed,
       if(is_listed, m.unit_price, NULL) AS list_price,
       (l.unit_price::DECIMAL(19, 2) - list_price)::DECIMAL(19, 2) AS price_gap
FROM ordered l ASOF LEFT JOIN menu m
  ON l.item_id = m.item_id AND l.workstation_id = m.workstation_id AND l.cdc_start_lsn >= m.cdc_start_lsn
