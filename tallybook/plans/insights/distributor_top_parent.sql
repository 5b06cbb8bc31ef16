WITH RECURSIVE below_top AS (
    SELECT dist_id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'broken' END AS status, dist_id AS top_id, 0 AS depth
    FROM distributors
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT dist_id FROM distributors)
    UNION ALL
    SELECT child.dist_id, status, top_id, depth + 1
    FROM below_top
    JOIN distributors child ON child.parent_id = below_top.dist_id
)
SELECT dist_id, coalesce(status, 'loop') AS status, top_id, depth
FROM distributors
LEFT JOIN below_top USING (dist_id)
