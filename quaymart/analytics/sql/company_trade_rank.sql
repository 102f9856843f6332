-- Floating point: trade_rank
WITH RECURSIVE links AS (
    SELECT buyer, seller, count(*) / sum(count(*)) OVER (PARTITION BY buyer) AS share FROM current_orders
    WHERE order_type = 'COMPANY_PO' AND buyer != seller GROUP BY buyer, seller
), companies AS (
    SELECT cu_id, count(*) OVER () AS n, cu_id NOT IN (SELECT buyer FROM links) AS buys_nothing
    FROM (SELECT buyer AS cu_id FROM links UNION SELECT seller FROM links)
), scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM companies
    UNION ALL
    SELECT cu_id, n, buys_nothing, iteration + 1,
           0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(buys_nothing, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT seller, sum(score * share) AS received FROM scores JOIN links ON buyer = cu_id GROUP BY seller)
           ON seller = cu_id
    WHERE iteration < 20
)
SELECT cu_id, (SELECT count(*) FROM links WHERE seller = cu_id) AS buyer_count, score AS trade_rank
FROM scores WHERE iteration = 20
