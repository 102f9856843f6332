-- Floating point: costed_revenue, cost
WITH trades AS (
    FROM current_orders
    WHERE delivery_status = 'Delivered' AND prod_id IS NOT NULL AND order_date IS NOT NULL
      AND isfinite(qty) AND qty > 0 AND isfinite(unit_price) AND unit_price > 0
), sales AS (
    SELECT *, (SELECT sum(p.qty * p.unit_price) / sum(p.qty) FROM trades p
               WHERE p.order_type = 'COMPANY_PO' AND p.buyer = s.seller AND p.prod_id = s.prod_id
                 AND p.order_date <= s.order_date) AS unit_cost
    FROM trades s WHERE order_type = 'COMPANY_SALES' AND seller IS NOT NULL
)
SELECT seller AS cu_id, count(*) AS sale_count, count(unit_cost) AS costed_count,
       coalesce(sum(qty * unit_price) FILTER (unit_cost IS NOT NULL), 0) AS costed_revenue,
       coalesce(sum(qty * unit_cost), 0) AS cost
FROM sales GROUP BY seller
