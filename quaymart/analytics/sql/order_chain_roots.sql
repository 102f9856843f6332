WITH RECURSIVE chains AS (
    SELECT order_num, if(parent_order_num IS NULL, 'rooted', 'dangling') AS state, order_num AS root, 0 AS depth
    FROM current_orders o WHERE NOT EXISTS (FROM current_orders p WHERE p.order_num = o.parent_order_num)
    UNION ALL
    SELECT o.order_num, state, root, depth + 1 FROM chains c JOIN current_orders o ON o.parent_order_num = c.order_num
)
SELECT order_num, coalesce(state, 'cycle') AS chain_state, root AS root_order_num, depth,
       nullif(count(root) OVER (PARTITION BY root), 0) AS family_size
FROM current_orders LEFT JOIN chains USING (order_num)
