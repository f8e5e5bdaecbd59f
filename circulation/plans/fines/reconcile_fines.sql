WITH fines AS {{repaid_fines}},
repeats AS (
    SELECT * FROM repayments WHERE amount_repaid > 0
    QUALIFY row_number() OVER (PARTITION BY fine_id, repayment_date, amount_repaid) > 1
),
findings(fine_id, problem, member_id, amount) AS (
    SELECT fine_id, 'paid_mismatch', member_id, fines_paid - repaid FROM fines
    UNION ALL
    SELECT fine_id, 'balance_mismatch', member_id,
           total_overdue_fine - fines_paid - fines_outstanding
    FROM fines
    UNION ALL
    SELECT fine_id, 'overpaid', member_id, greatest(repaid - total_overdue_fine, 0) FROM fines
    UNION ALL
    SELECT fine_id, 'double_charge', member_id, sum(amount_repaid)
    FROM fines JOIN repeats USING (fine_id) GROUP BY ALL
)
SELECT * FROM findings WHERE amount <> 0
