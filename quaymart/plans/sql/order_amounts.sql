SELECT order_num, qty * unit_price AS total_amount, amount,
       round(amount * 0.000001, 2)::DECIMAL(38, 2) AS amount_in_million
FROM current_orders
