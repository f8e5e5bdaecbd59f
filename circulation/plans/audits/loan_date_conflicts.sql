WITH gaps AS (
    SELECT loan_id,
           loan_date - loan_due_date AS due_before_loan,
           loan_date - loan_return_date AS return_before_loan,
           date_joined - loan_date AS before_joining,
           loan_date - date_left AS after_leaving,
           date_added - loan_date AS before_added,
           loan_date - date_lost_or_removed AS after_removal
    FROM loans LEFT JOIN members USING (member_id) LEFT JOIN catalogue USING (item_id)
)
SELECT loan_id, name AS conflict, value::INT AS days_off
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (loan_id)))
WHERE value > 0
