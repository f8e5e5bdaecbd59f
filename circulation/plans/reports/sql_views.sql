SELECT member_id, count(*) AS history_rows,
       count(*) FILTER (lower(rtrim(current_status, ' ')) = 'overdue') AS overdue_rows,
       (SELECT sum(overdue_fee) FROM {{overdue_fee}} WHERE member_id = h.member_id) AS fee_total
FROM {{loans_with_fines}} h
GROUP BY member_id
