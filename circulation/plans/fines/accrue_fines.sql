WITH accrued AS (
    SELECT member_id, sum(overdue_fee) AS accrued_fee
    FROM {{overdue_fee}} SEMI JOIN members USING (member_id)
    GROUP BY member_id
    HAVING accrued_fee > 0
),
unsettled AS (
    SELECT DISTINCT ON (member_id) * FROM overdue_fines WHERE fines_outstanding > 0
    ORDER BY fine_id DESC
),
charges AS (
    SELECT member_id, accrued_fee, fine_id,
           greatest(accrued_fee, total_overdue_fine) AS total,
           coalesce(fines_outstanding + total - total_overdue_fine, total) AS outstanding,
           CASE WHEN accrued_fee <= total_overdue_fine THEN 'kept'
                WHEN total > 214748.3647 OR outstanding > 214748.3647 THEN 'rejected'
                WHEN fine_id IS NULL THEN 'inserted' ELSE 'raised' END AS action
    FROM (SELECT member_id, accrued_fee::DECIMAL(24, 4) AS accrued_fee FROM accrued)
    LEFT JOIN unsettled USING (member_id)
)
SELECT member_id, accrued_fee::DECIMAL(38, 1) AS accrued_fee, action,
       CASE WHEN action = 'inserted' THEN (SELECT coalesce(max(fine_id), 0) FROM overdue_fines)
                + rank() OVER (PARTITION BY action ORDER BY member_id)
            WHEN action <> 'rejected' THEN fine_id END AS fine_id,
       CASE WHEN action <> 'rejected' THEN total END::DECIMAL(10, 4) AS total_overdue_fine,
       CASE WHEN action <> 'rejected' THEN outstanding END::DECIMAL(10, 4) AS fines_outstanding
FROM charges
