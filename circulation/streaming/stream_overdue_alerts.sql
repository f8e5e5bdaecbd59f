WITH aged AS (
    SELECT *, (SELECT max(changed_at)::DATE FROM loan_changes) - loan_due_date AS days
    FROM {{stream_loan_upserts}}
)
SELECT loan_id, member_id, item_id, loan_due_date, (days * 0.1)::DECIMAL(12, 1) AS overdue_fee
FROM aged
WHERE loan_return_date IS NULL AND days > 0
