WITH sold AS (
    SELECT prod_id, sum(amount) AS sales FROM current_orders
    WHERE delivery_status = 'Delivered' AND prod_id IS NOT NULL GROUP BY prod_id HAVING sales > 0
)
SELECT *, row_number() OVER best_first AS sales_rank, sum(sales) OVER best_first AS cumulative_sales,
       CASE WHEN cumulative_sales - sales < 0.80 * sum(sales) OVER () THEN 'A'
            WHEN cumulative_sales - sales < 0.95 * sum(sales) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM sold WINDOW best_first AS (ORDER BY sales DESC, prod_id)
