SELECT u.* EXCLUDE (last_seq),
       CASE WHEN l.loan_id IS NULL THEN 'inserted'
            WHEN (u.member_id, u.item_id, u.loan_date, u.loan_due_date, u.loan_return_date)
                 IS DISTINCT FROM
                 (l.member_id, l.item_id, l.loan_date, l.loan_due_date, l.loan_return_date)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM {{stream_loan_upserts}} u LEFT JOIN loans l ON l.loan_id = u.loan_id
