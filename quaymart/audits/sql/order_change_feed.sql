SELECT n.order_num, n.extract_date, o.extract_date AS previous_date,
       concat_ws(',',
           if(n.parent_order_num IS DISTINCT FROM o.parent_order_num, 'parent_order_num', NULL),
           if(n.order_type IS DISTINCT FROM o.order_type, 'order_type', NULL),
           if(n.buyer IS DISTINCT FROM o.buyer, 'buyer', NULL),
           if(n.seller IS DISTINCT FROM o.seller, 'seller', NULL),
           if(n.prod_id IS DISTINCT FROM o.prod_id, 'prod_id', NULL),
           if(n.ordered_by IS DISTINCT FROM o.ordered_by, 'ordered_by', NULL),
           if(n.qty IS DISTINCT FROM o.qty, 'qty', NULL),
           if(n.unit_price IS DISTINCT FROM o.unit_price, 'unit_price', NULL),
           if(n.total_amount IS DISTINCT FROM o.total_amount, 'total_amount', NULL),
           if(n.order_date IS DISTINCT FROM o.order_date, 'order_date', NULL),
           if(n.shipping_address IS DISTINCT FROM o.shipping_address, 'shipping_address', NULL),
           if(n.delivery_contact IS DISTINCT FROM o.delivery_contact, 'delivery_contact', NULL),
           if(n.delivery_status IS DISTINCT FROM o.delivery_status, 'delivery_status', NULL),
           if(n.delivered_date IS DISTINCT FROM o.delivered_date, 'delivered_date', NULL)
       ) AS changed_columns,
       o.delivery_status AS old_status, n.delivery_status AS new_status
FROM sound_orders n ASOF JOIN sound_orders o ON n.order_num = o.order_num AND n.extract_date > o.extract_date
WHERE changed_columns != ''
