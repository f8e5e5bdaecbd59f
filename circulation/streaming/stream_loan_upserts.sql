SELECT DISTINCT ON (loan_id) * EXCLUDE (seq, changed_at), seq AS last_seq
FROM (FROM loans UNION ALL BY NAME FROM loan_changes)
ORDER BY seq DESC NULLS LAST
