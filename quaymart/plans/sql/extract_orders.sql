SELECT * EXCLUDE (extract_date) REPLACE (
    nullif(order_type, 'NULL') AS order_type,
    nullif(shipping_address, 'NULL') AS shipping_address,
    nullif(delivery_contact, 'NULL') AS delivery_contact,
    nullif(delivery_status, 'NULL') AS delivery_status
)
FROM src_orders
WHERE extract_date = (SELECT max(extract_date) FROM src_orders)
