WITH decided AS (
    SELECT *, count(reasons) OVER (PARTITION BY batch_id) = 0 AS appended FROM {{checked_intake}}
)
SELECT seq, batch_id, appended,
       CASE WHEN appended THEN (SELECT coalesce(max(loan_id), 0) FROM loans)
           + rank() OVER (PARTITION BY appended ORDER BY batch_id, seq) END AS loan_id,
       member_id, item_id,
       CASE WHEN appended THEN loan_date END AS loan_date,
       CASE WHEN appended THEN loan_due_date END AS loan_due_date,
       CASE WHEN appended THEN loan_return_date END AS loan_return_date
FROM decided
