-- Floating point: period_ratio, price_index
WITH pairs AS (
    SELECT *, lag(unit_price) OVER (PARTITION BY cu_id, prod_id ORDER BY extract_date) AS old_price FROM sound_price
    QUALIFY isfinite(unit_price) AND isfinite(old_price) AND unit_price > 0 AND old_price > 0
), periods AS (
    SELECT department, pairs.extract_date, count(*) AS pair_count, count(*) FILTER (unit_price > old_price) AS raised,
           count(*) FILTER (unit_price < old_price) AS lowered, geomean(unit_price / old_price) AS period_ratio
    FROM pairs LEFT JOIN current_product USING (prod_id) GROUP BY department, pairs.extract_date
)
SELECT *, 100 * product(period_ratio) OVER (PARTITION BY department ORDER BY extract_date) AS price_index FROM periods
