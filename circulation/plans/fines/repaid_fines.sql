SELECT *,
       (SELECT coalesce(sum(amount_repaid), 0) FROM repayments WHERE fine_id = f.fine_id) AS repaid
FROM overdue_fines f
