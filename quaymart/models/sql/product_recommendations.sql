-- Open columns: prod_id
WITH bought AS (
    SELECT DISTINCT buyer, prod_id FROM current_orders
    WHERE order_type = 'COMPANY_SALES' AND delivery_status = 'Delivered' AND order_date < '2022-01-01'
      AND buyer IS NOT NULL AND prod_id IS NOT NULL
)
SELECT buyer,
       unnest(generate_series(1, least(5, (SELECT count(DISTINCT prod_id) FROM bought) - owned)))::INT AS rec_rank
FROM (SELECT buyer, count(*) AS owned FROM bought GROUP BY buyer)
