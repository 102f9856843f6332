SELECT * FROM top_country
