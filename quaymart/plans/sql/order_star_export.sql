SELECT order_num, order_date, strftime(order_date, '%Y%m') AS month_ky, order_type, delivery_status,
       description, department, seller_name, buyer_name, country, amount
FROM described_orders WHERE order_date BETWEEN '2019-01-01' AND '2028-12-28'
