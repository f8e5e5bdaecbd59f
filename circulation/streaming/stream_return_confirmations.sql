SELECT DISTINCT ON (s.seq) s.seq, s.item_id, scanned_at, c.seq AS change_seq, changed_at
FROM loan_returns s
LEFT JOIN loan_changes c ON c.item_id = s.item_id AND c.loan_return_date IS NOT NULL
                        AND changed_at BETWEEN scanned_at AND scanned_at + INTERVAL 30 MINUTE
WHERE s.item_id IS NOT NULL
ORDER BY changed_at, c.seq
