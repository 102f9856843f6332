-- Open columns: prod_key
SELECT n.* EXCLUDE (extract_date),
       o.description AS stored_description, o.department AS stored_department, o.class AS stored_class
FROM sound_product n ASOF JOIN sound_product o ON n.prod_id = o.prod_id AND n.extract_date > o.extract_date
WHERE n.extract_date = (SELECT max(extract_date) FROM src_product)
