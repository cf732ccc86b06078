SELECT l.pr_key AS line_key, b.pr_key AS bill_key, l.item_id, l.quantity, l.amount,
       b.workstation_id, b.tran_date, b.channel, b.status AS bill_status
FROM lines l JOIN bills b ON l.fr_key = b.pr_key
