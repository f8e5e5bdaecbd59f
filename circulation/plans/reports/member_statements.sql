SELECT member_id, date_left IS NOT NULL AS has_left, borrowed.*, fined.*, paid.*
FROM members m,
     LATERAL (SELECT count(*) AS loan_count, count(*) - count(loan_return_date) AS open_loans,
                     count(nullif(overdue_fee, 0)) AS overdue_loans,
                     coalesce(sum(overdue_fee), 0) AS accrued_fees
              FROM {{overdue_fee}} WHERE member_id = m.member_id) borrowed,
     LATERAL (SELECT coalesce(sum(total_overdue_fine), 0) AS fines_total,
                     coalesce(sum(fines_outstanding), 0) AS fines_outstanding
              FROM overdue_fines WHERE member_id = m.member_id) fined,
     LATERAL (SELECT coalesce(sum(amount_repaid), 0) AS repaid,
                     max(repayment_date) AS last_repayment
              FROM repayments JOIN overdue_fines USING (fine_id)
              WHERE member_id = m.member_id) paid
