SELECT order_num, description, buyer_name, buyer_country, seller_name, seller_country, country FROM described_orders
