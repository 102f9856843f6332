SELECT login_name, is_company, party_id, name, country, count(*) AS hit_count
FROM parties JOIN hits ON username = login_name GROUP BY ALL
