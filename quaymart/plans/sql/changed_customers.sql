SELECT n.do_id,
       concat_ws(',',
           if(n.first_name IS DISTINCT FROM o.first_name, 'first_name', NULL),
           if(n.full_name IS DISTINCT FROM o.full_name, 'full_name', NULL),
           if(n.last_name IS DISTINCT FROM o.last_name, 'last_name', NULL),
           if(n.dob IS DISTINCT FROM o.dob, 'dob', NULL),
           if(n.login_name IS DISTINCT FROM o.login_name, 'login_name', NULL),
           if(n.country IS DISTINCT FROM o.country, 'country', NULL),
           if(n.location IS DISTINCT FROM o.location, 'location', NULL)
       ) AS changed_columns
FROM sound_customer n ASOF JOIN sound_customer o ON n.do_id = o.do_id AND n.extract_date > o.extract_date
WHERE changed_columns != '' AND n.extract_date = (SELECT max(extract_date) FROM src_customer)
