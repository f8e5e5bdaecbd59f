SELECT member_id, first_name, middle_name, last_name, email, telephone
FROM members ANTI JOIN loans USING (member_id)
