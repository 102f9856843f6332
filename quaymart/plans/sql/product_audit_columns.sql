SELECT prod_id, if(extract_date = (SELECT max(extract_date) FROM src_product), action, 'unchanged') AS action,
       current_flg, rcd_insert_dt, rcd_update_dt
FROM loaded_product
