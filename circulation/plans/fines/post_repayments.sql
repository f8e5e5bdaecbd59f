WITH posted AS (
    SELECT *, total_overdue_fine - repaid AS rest,
           least(repaid, rest) >= -214748.3648 AND greatest(repaid, rest) <= 214748.3647 AS fits
    FROM {{repaid_fines}}
)
SELECT fine_id, member_id, total_overdue_fine,
       if(fits, repaid, p.fines_paid)::DECIMAL(10, 4) AS fines_paid,
       if(fits, rest, p.fines_outstanding)::DECIMAL(10, 4) AS fines_outstanding,
       CASE WHEN NOT fits THEN 'rejected'
            WHEN repaid = p.fines_paid AND rest = p.fines_outstanding THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM posted p
