SELECT member_id, first_name || ' ' || last_name AS short_name,
       first_name || ' ' || middle_name || ' ' || last_name AS long_name
FROM members
