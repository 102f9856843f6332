SELECT order_type, count(*) AS row_count,
       CASE WHEN order_type = 'COMPANY_PO' THEN 'company'
            WHEN regexp_full_match(order_type, '(?s)COMPANY.SALES') THEN 'customer' ELSE 'unknown' END AS buyer_in_load,
       if(regexp_full_match(order_type, '(?s)COMPANY.PO'), 'company', buyer_in_load) AS buyer_in_reports
FROM src_orders GROUP BY order_type
