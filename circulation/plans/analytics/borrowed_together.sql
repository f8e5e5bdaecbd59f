-- The widest reader is added afterwards, only so that this statement finishes in good time.
WITH links AS MATERIALIZED (SELECT DISTINCT member_id, item_id FROM loans),
widest AS MATERIALIZED (SELECT mode(member_id) AS member_id FROM links),
items AS (
    SELECT item_id, count(*) AS readers, bool_or(member_id IN (FROM widest)) AS by_widest
    FROM links GROUP BY item_id
),
others AS (SELECT * FROM links ANTI JOIN widest USING (member_id)),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
    FROM others a JOIN others b ON a.member_id = b.member_id AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT item_a, item_b, n + (a.by_widest AND b.by_widest)::INT AS common_readers,
       a.readers AS readers_a, b.readers AS readers_b,
       common_readers * (SELECT count(DISTINCT member_id) FROM links)
           / (readers_a * readers_b) AS lift
FROM pairs JOIN items a ON a.item_id = item_a JOIN items b ON b.item_id = item_b
WHERE common_readers >= 3
