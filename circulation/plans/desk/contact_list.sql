SELECT member_id, last_name AS surname, email, telephone FROM members
