WITH shelved AS (
    SELECT item_id, lower(rtrim(item_type, ' ')) AS item_type
    FROM catalogue
    WHERE lower(rtrim(current_status, ' ')) = 'available'
)
SELECT *, rank() OVER (PARTITION BY item_type ORDER BY sha256('2023-04-19:' || item_id)) AS draw_no,
       count(*) OVER (PARTITION BY item_type) AS stratum_size
FROM shelved
QUALIFY draw_no <= (stratum_size + 49) // 50
