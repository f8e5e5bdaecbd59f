WITH entries AS (
    SELECT DISTINCT *, entry_kind = 'fine' AS is_fine, if(is_fine, member_id, fine_id) AS parent_id
    FROM desk_journal
    WHERE entry_kind IN ('fine', 'repayment')
),
checked AS (
    SELECT *,
           CASE WHEN parent_id IS NULL OR amount IS NULL THEN 'required'
                WHEN NOT is_fine AND repayment_method IS NULL THEN 'required'
                WHEN is_fine AND amount NOT BETWEEN -214748.3648 AND 214748.3647 THEN 'bounds'
                WHEN amount NOT BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN 'bounds'
                WHEN NOT is_fine AND length(
                    regexp_replace(repayment_method, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')
                ) > 10 THEN 'bounds'
                WHEN is_fine AND parent_id NOT IN (SELECT member_id FROM members) THEN 'orphan'
                WHEN NOT is_fine AND parent_id NOT IN (SELECT fine_id FROM overdue_fines)
                THEN 'orphan' END AS fault
    FROM entries
),
decided AS (
    SELECT *,
           CASE WHEN count(fault) OVER (PARTITION BY batch_id) > 0
                THEN coalesce(fault, 'batch_failed') END AS reason
    FROM checked
)
SELECT seq, batch_id, entry_kind, parent_id, amount,
       CASE WHEN reason IS NULL
            THEN if(is_fine, (SELECT coalesce(max(fine_id), 0) FROM overdue_fines),
                             (SELECT coalesce(max(repayment_id), 0) FROM repayments))
                 + rank() OVER (PARTITION BY entry_kind, reason ORDER BY batch_id, seq)
            END AS new_id,
       reason
FROM decided
