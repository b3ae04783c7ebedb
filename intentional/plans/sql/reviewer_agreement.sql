-- Per reviewer: earlier labelled reviews of requests whose latest review has a label,
-- and how many agree with that latest label.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM request_reviews
), latest AS (
    SELECT request_id, review_id AS latest_id, label AS latest_label FROM ranked WHERE rn = 1 AND label IS NOT NULL
)
SELECT r.reviewer, count(*) AS n_compared, count(*) FILTER (WHERE r.label = l.latest_label) AS n_agree,
       count(*) FILTER (WHERE r.label = l.latest_label) / count(*) AS agreement
FROM request_reviews r JOIN latest l ON r.request_id = l.request_id
WHERE r.label IS NOT NULL AND r.review_id <> l.latest_id
GROUP BY r.reviewer
