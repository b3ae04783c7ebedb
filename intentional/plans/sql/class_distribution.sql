-- Rows per prepared label on each side of the split, with the label's share.
WITH trimmed AS (
    SELECT *, regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
    FROM utterances
), parsed AS (
    SELECT utterance_id, workspace_id, message, locale, created_at,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE)
                WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS label
    FROM trimmed
), prepared AS (
    SELECT * FROM parsed
    WHERE message IS NOT NULL AND utterance_id IS NOT NULL AND workspace_id IS NOT NULL
      AND locale IS NOT NULL AND created_at IS NOT NULL AND label IS NOT NULL
      AND NOT isnan(label) AND NOT isinf(label) AND label >= 0 AND label = floor(label)
),
split AS (
    SELECT *, substr(md5(message), 1, 2) < '33' AS is_test FROM prepared
)
SELECT label,
       CAST(count(*) FILTER (WHERE NOT is_test) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE is_test) AS BIGINT) AS n_test,
       count(*) / (SELECT count(*) FROM split) AS share
FROM split GROUP BY label
