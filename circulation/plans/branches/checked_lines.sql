-- Each well-formed line with its ids, its unique values and why it cannot be loaded, if so.
WITH lines AS MATERIALIZED (
    SELECT seq, target_table,
           max(id_value) FILTER (kind = 'key') AS id,
           max(id_value) FILTER (kind = 'id' AND column_name = 'member_id') AS member_id,
           max(id_value) FILTER (kind = 'id' AND column_name = 'item_id') AS item_id,
           max(id_value) FILTER (kind = 'id' AND column_name = 'fine_id') AS fine_id,
           max(lower(rtrim(raw_text, ' '))) FILTER (column_name = 'username') AS username,
           max(lower(rtrim(raw_text, ' '))) FILTER (column_name = 'email') AS email,
           max(lower(rtrim(raw_text, ' '))) FILTER (column_name = 'isbn_no') AS isbn_no,
           CASE WHEN bool_or(raw_text IS NOT NULL AND NOT converted) THEN 'type'
                WHEN bool_or(required AND raw_text IS NULL) THEN 'required'
                WHEN bool_or(out_of_bounds) THEN 'bounds'
                WHEN bool_or(column_name = 'email'
                             AND NOT regexp_full_match(raw_text, '(?s).+@.+\..+')) THEN 'email'
           END AS fault
    FROM {{dump_values}}
    GROUP BY seq, target_table
),
firsts AS (
    SELECT * FROM lines WHERE fault IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY target_table, id)
        AND (username IS NULL OR seq = min(seq) OVER (PARTITION BY username))
        AND (email IS NULL OR seq = min(seq) OVER (PARTITION BY email))
        AND (isbn_no IS NULL OR seq = min(seq) OVER (PARTITION BY isbn_no))
),
people AS (SELECT id FROM firsts WHERE target_table = 'members'),
items AS (SELECT id FROM firsts WHERE target_table = 'catalogue'),
fines AS (SELECT id FROM firsts WHERE target_table = 'overdue_fines' AND member_id IN (FROM people))
SELECT * EXCLUDE (fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN seq NOT IN (SELECT seq FROM firsts) THEN 'duplicate'
            WHEN (member_id IS NOT NULL AND member_id NOT IN (FROM people))
              OR (item_id IS NOT NULL AND item_id NOT IN (FROM items))
              OR (fine_id IS NOT NULL AND fine_id NOT IN (FROM fines)) THEN 'orphan' END AS reason
FROM lines
