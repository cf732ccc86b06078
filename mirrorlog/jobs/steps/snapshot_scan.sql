SELECT * FROM sale_detail_snapshot
