WITH edits AS (
    SELECT member_id, NULL AS seq, NULL AS valid_from, address_1, address_2, city, postcode
    FROM members
    UNION ALL
    SELECT member_id, seq, patched_at, address_1, address_2, city, postcode
    FROM member_patches SEMI JOIN members USING (member_id)
),
addresses AS (
    SELECT member_id, seq, valid_from, {
        'address_1': last_value(address_1 IGNORE NULLS) OVER so_far,
        'address_2': last_value(address_2 IGNORE NULLS) OVER so_far,
        'city': last_value(city IGNORE NULLS) OVER so_far,
        'postcode': last_value(postcode IGNORE NULLS) OVER so_far
    } AS address
    FROM edits
    WINDOW so_far AS (PARTITION BY member_id ORDER BY seq NULLS FIRST)
),
versions AS (
    SELECT * FROM addresses
    QUALIFY address IS DISTINCT FROM
            lag(address) OVER (PARTITION BY member_id ORDER BY seq NULLS FIRST)
)
SELECT member_id, row_number() OVER in_order AS version_no, address.*,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY member_id ORDER BY seq NULLS FIRST)
