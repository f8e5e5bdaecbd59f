SELECT member_id, username,
       count(*) OVER same AS holders, min(member_id) OVER same AS first_member_id
FROM members
WINDOW same AS (PARTITION BY lower(rtrim(username, ' ')))
QUALIFY holders > 1
