WITH writes AS (
    SELECT workstation_id, modified_at,
           modified_at - lag(modified_at) OVER (PARTITION BY workstation_id ORDER BY modified_at) AS silence
    FROM bill_log WHERE cdc_operation != 1 AND workstation_id IS NOT NULL AND modified_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY workstation_id ORDER BY modified_at) AS session_no
    FROM writes
)
SELECT workstation_id, min(modified_at) AS session_start, max(modified_at) AS session_end, count(*) AS change_count
FROM numbered GROUP BY workstation_id, session_no
