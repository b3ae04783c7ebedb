-- The latest review of each request (ties to the larger review id), its own label even when null,
-- and the review count.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY request_id ORDER BY reviewed_at DESC, review_id DESC) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_reviews
    FROM request_reviews
)
SELECT request_id, review_id, label, reviewed_at, n_reviews FROM ranked WHERE rn = 1
