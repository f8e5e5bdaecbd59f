WITH reports AS (
    SELECT DISTINCT * FROM desk_journal WHERE entry_kind = 'loss' AND item_id IS NOT NULL
),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS reports
    FROM reports
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY entered_at, seq) = 1
)
SELECT f.item_id, reports, seq AS report_seq, member_id,
       CASE WHEN c.item_id IS NULL THEN 'unknown'
            WHEN lower(rtrim(c.current_status, ' ')) = 'lost/removed' THEN 'already_lost'
            ELSE 'written_off' END AS outcome,
       if(outcome = 'written_off', 'Lost/Removed', c.current_status) AS current_status,
       if(outcome = 'written_off', entered_at::DATE, c.date_lost_or_removed) AS date_lost_or_removed
FROM firsts f LEFT JOIN catalogue c ON c.item_id = f.item_id
