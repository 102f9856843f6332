SELECT *, row_number() OVER (ORDER BY hit_count DESC, country NULLS LAST)::INT AS activity_rank FROM country_hits
