SELECT a.loan_id AS first_loan_id, b.loan_id AS second_loan_id, item_id,
       greatest(a.loan_date, b.loan_date) AS overlap_from,
       least(a.loan_return_date, b.loan_return_date) AS overlap_until,
       a.member_id = b.member_id AS same_member
FROM loans a JOIN loans b USING (item_id)
WHERE a.loan_id < b.loan_id AND coalesce(overlap_from < overlap_until, true)
