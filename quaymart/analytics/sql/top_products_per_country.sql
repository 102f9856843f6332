WITH sold AS (
    SELECT coalesce(if(order_type = 'COMPANY_PO' OR order_type LIKE 'COMPANY_SALES', buyer_country, NULL),
                    seller_country) AS country,
           prod_id, description, coalesce(sum(amount), 0) AS sales
    FROM described_orders WHERE delivery_status = 'Delivered' AND prod_id IS NOT NULL GROUP BY ALL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY sales DESC, prod_id)::INT AS sales_rank,
       prod_id, description, sales
FROM sold WHERE country IS NOT NULL QUALIFY sales_rank <= 5
