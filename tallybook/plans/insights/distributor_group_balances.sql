WITH RECURSIVE membership AS (
    SELECT dist_id AS head, dist_id AS member FROM distributors
    UNION
    SELECT head, child.dist_id FROM membership JOIN distributors child ON child.parent_id = member
)
SELECT head AS dist_id, trx_iso_cntry_cd, bal_type_id,
       coalesce(sum(amount) FILTER (member = head), 0) AS own_total,
       coalesce(sum(amount), 0) AS group_total,
       count(DISTINCT member) AS active_members
FROM membership
JOIN postings p ON p.dist_id = member
WHERE quarter = '2018Q3'
GROUP BY head, trx_iso_cntry_cd, bal_type_id
