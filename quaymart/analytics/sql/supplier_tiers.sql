WITH RECURSIVE flows AS (
    SELECT DISTINCT seller, buyer FROM current_orders
    WHERE order_type = 'COMPANY_PO' AND buyer IN (SELECT cu_id FROM current_company)
), reached(cu_id, tier, source_cu_id) USING KEY (cu_id) AS (
    SELECT cu_id, 0, cu_id FROM current_company WHERE supplier_flag = 'Y'
    UNION ALL
    SELECT buyer, min(tier) + 1, min(source_cu_id) FROM reached JOIN flows ON seller = cu_id
    WHERE buyer NOT IN (SELECT cu_id FROM recurring.reached) GROUP BY buyer
)
SELECT cu_id, tier, source_cu_id FROM current_company LEFT JOIN reached USING (cu_id)
