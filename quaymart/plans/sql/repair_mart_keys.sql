WITH inherited AS (
    SELECT 'product' AS kind, prod_id AS id, prod_key AS own_key, rcd_update_dt
    FROM (SELECT DISTINCT * FROM legacy_product)
    UNION ALL SELECT 'company', cu_id, cu_key, rcd_update_dt FROM (SELECT DISTINCT * FROM legacy_company)
    UNION ALL SELECT 'customer', do_id, do_key, rcd_update_dt FROM (SELECT DISTINCT * FROM legacy_customer)
    UNION ALL SELECT 'order', order_num, order_key, rcd_update_dt FROM (SELECT DISTINCT * FROM legacy_orders)
), survivors AS (
    FROM (SELECT *, max(own_key) OVER (PARTITION BY kind) AS highest FROM inherited)
    WHERE id IS NOT NULL AND own_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY kind, id ORDER BY rcd_update_dt DESC NULLS LAST, own_key) = 1
), keyed AS (
    SELECT *, CASE WHEN keeps THEN own_key
                   ELSE (highest::HUGEINT + row_number() OVER (PARTITION BY kind, keeps ORDER BY id))::BIGINT END AS key
    FROM (SELECT *, id = min(id) OVER (PARTITION BY kind, own_key) AS keeps FROM survivors)
)
SELECT order_num, own.key AS order_key, b.key AS buyer_key, s.key AS seller_key, p.key AS prod_key,
       [own.key, b.key, s.key, p.key] IS DISTINCT FROM [o.order_key, o.buyer_key, o.seller_key, o.prod_key] AS rekeyed
FROM (SELECT DISTINCT * FROM legacy_orders) o
JOIN keyed own ON own.kind = 'order' AND own.id = order_num AND own.own_key = o.order_key
              AND own.rcd_update_dt IS NOT DISTINCT FROM o.rcd_update_dt
JOIN keyed b ON b.kind = if(order_type = 'COMPANY_PO', 'company', 'customer') AND b.id = buyer
JOIN keyed s ON s.kind = 'company' AND s.id = seller
JOIN keyed p ON p.kind = 'product' AND p.id = prod_id
