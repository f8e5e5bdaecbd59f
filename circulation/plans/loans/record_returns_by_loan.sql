WITH scans AS (SELECT DISTINCT ON (loan_id) * FROM loan_returns ORDER BY seq DESC)
SELECT l.* REPLACE (s.loan_return_date AS loan_return_date),
       l.loan_return_date AS previous_return_date, s.seq AS return_seq
FROM loans l JOIN scans s USING (loan_id)
