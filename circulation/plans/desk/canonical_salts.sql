SELECT member_id, upper(m.salt) AS salt, m.salt = upper(m.salt) AS is_canonical FROM members m
