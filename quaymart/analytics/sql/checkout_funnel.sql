WITH gaps AS (
    SELECT username, time, request, epoch(time) - lag(epoch(time)) OVER (PARTITION BY username ORDER BY time) AS gap
    FROM hits WHERE username != '-'
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY username ORDER BY time) AS visit FROM gaps
), views AS (
    FROM numbered WHERE starts_with(request, 'GET /product/')
), carts AS (
    FROM numbered c WHERE starts_with(request, 'GET /cart')
    AND EXISTS (FROM views v WHERE v.username = c.username AND v.visit = c.visit AND v.time < c.time)
), checkouts AS (
    FROM numbered k WHERE starts_with(request, 'POST /checkout')
    AND EXISTS (FROM carts c WHERE c.username = k.username AND c.visit = k.visit AND c.time < k.time)
), visits AS (
    SELECT (username, visit) AS id, strftime(min(time), '%Y%m') AS month_ky FROM numbered GROUP BY username, visit
)
SELECT month_ky, count(*) AS visit_count,
       count(*) FILTER (id IN (SELECT (username, visit) FROM views)) AS viewed,
       count(*) FILTER (id IN (SELECT (username, visit) FROM carts)) AS carted,
       count(*) FILTER (id IN (SELECT (username, visit) FROM checkouts)) AS checked_out
FROM visits GROUP BY month_ky
