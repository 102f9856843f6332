-- However dirty the source, only the calendar rule may be broken.
WITH rules(table_name, own_rules) AS (
    VALUES ('product', []), ('company', []), ('customer', []),
           ('price', ['known_company', 'known_product', 'seamless_history']),
           ('orders', ['known_product', 'known_seller', 'known_buying_company', 'known_buying_customer'])
)
SELECT table_name, unnest(['unique_business_key', 'unique_surrogate_key'] || own_rules) AS rule, 0 AS violations
FROM rules
UNION ALL
SELECT 'orders', 'date_in_calendar', count(*) FROM loaded_orders
WHERE order_date IS NULL OR order_date NOT BETWEEN '2019-01-01' AND '2028-12-28'
