WITH RECURSIVE uses AS (
    SELECT workstation_id, item_id, material_id, quantity::DOUBLE AS quantity FROM recipes
    WHERE workstation_id IS NOT NULL AND item_id IS NOT NULL AND material_id IS NOT NULL AND quantity IS NOT NULL
),
reaches AS (
    SELECT workstation_id, item_id, material_id FROM uses
    UNION
    SELECT r.workstation_id, r.item_id, u.material_id
    FROM reaches r JOIN uses u ON u.workstation_id = r.workstation_id AND u.item_id = r.material_id
),
endless AS (
    SELECT workstation_id, item_id
    FROM reaches SEMI JOIN (FROM reaches WHERE item_id = material_id) USING (workstation_id, material_id)
),
paths AS (
    SELECT *, 1 AS depth FROM uses ANTI JOIN endless USING (workstation_id, item_id)
    UNION ALL
    SELECT p.workstation_id, p.item_id, u.material_id, p.quantity * u.quantity, depth + 1
    FROM paths p JOIN uses u ON u.workstation_id = p.workstation_id AND u.item_id = p.material_id
)
SELECT p.workstation_id, p.item_id, p.material_id, sum(p.quantity) AS total_quantity, max(depth) AS max_depth
FROM paths p ANTI JOIN uses u ON u.workstation_id = p.workstation_id AND u.item_id = p.material_id
GROUP BY ALL
