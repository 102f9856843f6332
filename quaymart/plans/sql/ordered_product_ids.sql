SELECT DISTINCT prod_id FROM src_orders
