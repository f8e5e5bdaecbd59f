SELECT member_id, year(date_joined)::INT AS year_joined, year(date_left)::INT AS year_left
FROM members
