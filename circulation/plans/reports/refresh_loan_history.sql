WITH both_states AS (
    SELECT *, -1 AS sign FROM loans
    UNION ALL SELECT * EXCLUDE (action), 1 FROM {{merge_loan_changes}}
)
SELECT loan_id, member_id, item_id, item_title, loan_date, loan_due_date,
       total_overdue_fine, fines_outstanding, sum(sign)::BIGINT AS copies_change
FROM both_states NATURAL JOIN catalogue NATURAL JOIN members NATURAL JOIN overdue_fines
GROUP BY ALL
HAVING copies_change <> 0
