SELECT seq, (SELECT coalesce(max(loan_id), 0) FROM loans) + rank() OVER (ORDER BY seq) AS loan_id
FROM (SELECT DISTINCT seq FROM loan_intake)
