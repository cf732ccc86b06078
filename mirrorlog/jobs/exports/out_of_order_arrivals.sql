WITH placed AS (
    SELECT *, {'lsn': cdc_start_lsn, 'seqval': cdc_seqval, 'operation': cdc_operation} AS place FROM valid_lines
),
led AS (
    SELECT *, max(place) OVER (
        PARTITION BY area_id, dinner_table_id, workstation_id ORDER BY landed_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS leader
    FROM placed
)
SELECT line_id, area_id, dinner_table_id, workstation_id, cdc_start_lsn AS line_lsn, leader.lsn AS leader_lsn,
       leader.operation = 1 AND cdc_operation != 1 AS would_revive
FROM led WHERE leader > place
