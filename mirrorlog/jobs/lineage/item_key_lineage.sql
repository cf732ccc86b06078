WITH RECURSIVE moves AS (
    SELECT workstation_id, cdc_start_lsn, cdc_seqval, cdc_start_lsn || cdc_seqval AS place,
           old.item_id AS old_item_id, new.item_id AS new_item_id
    FROM menu_log old JOIN menu_log new USING (workstation_id, cdc_start_lsn, cdc_seqval)
    WHERE old.cdc_operation = 1 AND new.cdc_operation = 2 AND old.item_id != new.item_id
),
successors AS (
    SELECT m.place, min(s.place) AS next_place, arg_min(s.new_item_id, s.place) AS next_code
    FROM moves m JOIN moves s
      ON s.workstation_id = m.workstation_id AND s.old_item_id = m.new_item_id AND s.place > m.place
    GROUP BY m.place
),
walks AS (
    SELECT place, place AS reached, new_item_id AS code, 0 AS steps FROM moves
    UNION ALL
    SELECT w.place, next_place, next_code, steps + 1 FROM walks w JOIN successors s ON s.place = w.reached
)
SELECT workstation_id, cdc_start_lsn, cdc_seqval, old_item_id, new_item_id,
       arg_max(code, steps) AS final_item_id, max(steps) AS later_moves
FROM moves JOIN walks USING (place) GROUP BY ALL
