WITH winners AS (
    SELECT * FROM menu_log WHERE cdc_start_lsn > '0001ff38000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY item_id, workstation_id ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC
    ) = 1
)
SELECT *, sync_time::DATE AS sync_date
FROM (
    SELECT *, TIMESTAMP '2024-02-01' AS sync_time FROM menu_base ANTI JOIN winners USING (item_id, workstation_id)
    UNION ALL
    SELECT *, TIMESTAMP '2024-02-02' FROM winners WHERE cdc_operation != 1
)
