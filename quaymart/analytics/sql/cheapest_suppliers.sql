SELECT prod_id, first(cu_id ORDER BY unit_price, cu_id) AS cu_id, min(unit_price) AS best_price,
       list(unit_price ORDER BY unit_price)[2] AS runner_up_price, count(*) AS offer_count
FROM current_price WHERE supplier_flag = 'Y' AND isfinite(unit_price) AND unit_price > 0 GROUP BY prod_id
