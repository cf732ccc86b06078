WITH RECURSIVE uses AS (
    SELECT DISTINCT workstation_id, item_id, material_id FROM recipes
    WHERE workstation_id IS NOT NULL AND item_id IS NOT NULL AND material_id IS NOT NULL
),
reaches AS (
    SELECT * FROM uses
    UNION
    SELECT r.workstation_id, r.item_id, u.material_id
    FROM reaches r JOIN uses u ON u.workstation_id = r.workstation_id AND u.item_id = r.material_id
)
SELECT workstation_id, item_id, min(material_id) AS group_item_id, count(*) AS group_size
FROM (SELECT * FROM reaches INTERSECT SELECT workstation_id, material_id, item_id FROM reaches)
GROUP BY ALL
