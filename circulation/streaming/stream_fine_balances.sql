SELECT member_id,
       (SELECT sum(total_overdue_fine) FROM overdue_fines WHERE member_id = f.member_id) AS fined,
       count(repayment_id) AS payments, coalesce(sum(amount_repaid), 0) AS repaid,
       (SELECT sum(total_overdue_fine) FROM overdue_fines WHERE member_id = f.member_id)
           - repaid AS balance,
       max(repayment_date) AS last_repayment
FROM overdue_fines f LEFT JOIN repayments USING (fine_id)
GROUP BY member_id
