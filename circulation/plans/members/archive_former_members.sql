WITH leaving AS (
    SELECT member_id FROM members WHERE date_left <= DATE '2022-04-19'
    EXCEPT SELECT member_id FROM loans WHERE loan_return_date IS NULL
    EXCEPT SELECT member_id FROM overdue_fines WHERE fines_outstanding <> 0
),
owned(table_name, row_key, member_id) AS (
    SELECT 'members', member_id, member_id FROM members
    UNION ALL
    SELECT 'loans', loan_id, member_id FROM loans
    UNION ALL
    SELECT 'overdue_fines', fine_id, member_id FROM overdue_fines
    UNION ALL
    SELECT 'repayments', repayment_id, member_id FROM repayments NATURAL JOIN overdue_fines
)
SELECT * FROM owned SEMI JOIN leaving USING (member_id)
