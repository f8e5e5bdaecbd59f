SELECT d.seq, d.target_table, CASE WHEN c.reason IS NULL THEN id END AS row_id,
       CASE WHEN c.seq IS NULL THEN 'malformed' ELSE c.reason END AS reason
FROM branch_dump d LEFT JOIN {{checked_lines}} c ON c.seq = d.seq
