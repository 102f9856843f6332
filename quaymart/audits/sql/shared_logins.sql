SELECT login_name, count(*) FILTER (is_company) AS company_count, count(*) FILTER (NOT is_company) AS customer_count,
       count(DISTINCT country) AS country_count, coalesce(lines, 0) AS hit_count,
       hit_count * (count(*) - 1) AS surplus_hits
FROM parties LEFT JOIN (SELECT username, count(*) AS lines FROM hits GROUP BY username) ON username = login_name
WHERE login_name IS NOT NULL GROUP BY login_name, lines HAVING count(*) > 1
