WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY prod_id) AS baskets
    FROM (SELECT DISTINCT coalesce(parent_order_num, order_num) AS basket, prod_id
          FROM current_orders WHERE prod_id IS NOT NULL)
)
SELECT a.prod_id AS prod_id_a, b.prod_id AS prod_id_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.prod_id < b.prod_id
GROUP BY a.prod_id, b.prod_id, a.baskets, b.baskets HAVING count(*) >= 3
