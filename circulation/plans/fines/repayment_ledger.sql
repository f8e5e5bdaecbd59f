WITH ledger AS (
    SELECT repayment_id, fine_id, repayment_date, amount_repaid,
           row_number() OVER in_order AS payment_no,
           sum(amount_repaid) OVER in_order AS paid_so_far,
           total_overdue_fine - paid_so_far AS balance
    FROM repayments JOIN overdue_fines USING (fine_id)
    WINDOW in_order AS (PARTITION BY fine_id ORDER BY repayment_date, repayment_id)
)
SELECT *, balance <= 0 AND count_if(balance <= 0) OVER so_far = 1 AS settles
FROM ledger
WINDOW so_far AS (PARTITION BY fine_id ORDER BY payment_no)
