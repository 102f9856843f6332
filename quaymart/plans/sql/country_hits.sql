SELECT * FROM country_hits
