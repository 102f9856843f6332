WITH per_product AS (
    SELECT department,
           (SELECT count(*) FROM loaded_price v
            WHERE v.prod_id = p.prod_id AND from_date <= '2022-07-04' AND to_date > '2022-07-04') AS offers,
           prod_id IN (SELECT prod_id FROM top_country_orders WHERE delivery_status = 'Delivered') AS is_popular,
           sold.*
    FROM current_product p, LATERAL (
        SELECT count(*) AS order_count, sum(amount) AS sales FROM loaded_orders o
        WHERE o.prod_id = p.prod_id AND delivery_status = 'Delivered' AND year(order_date) = 2021
    ) sold
)
SELECT department, count(*) AS products, sum(offers)::BIGINT AS current_offers,
       sum(order_count)::BIGINT AS orders_last_year, sum(sales) AS sales_last_year,
       count(*) FILTER (is_popular) AS products_sold_in_top_country
FROM per_product GROUP BY department
