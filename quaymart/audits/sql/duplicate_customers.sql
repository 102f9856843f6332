-- DuckDB counts edits in bytes, so each pair is first spelt in an alphabet of one-byte characters.
WITH people AS (
    SELECT do_id, dob, lower(trim(full_name, ' ')) AS name FROM current_customer
    WHERE length(name) >= 5 AND dob != '1900-01-01'
), pairs AS (
    SELECT a.do_id AS do_id_a, b.do_id AS do_id_b, a.dob,
           string_split(a.name, '') AS one, string_split(b.name, '') AS other,
           list_sort(list_distinct(one || other)) AS alphabet
    FROM people a JOIN people b ON a.dob = b.dob AND a.do_id < b.do_id
)
SELECT do_id_a, do_id_b, dob,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''))::INT AS edit_distance
FROM pairs WHERE edit_distance <= 2
