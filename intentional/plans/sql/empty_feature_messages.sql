-- Prepared rows with fewer than two tokens.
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
counted AS (
    SELECT utterance_id, message, label,
           CASE WHEN message = '' THEN 1
                WHEN regexp_replace(message, '[ \t\n\x0B\f\r]+$', '') = '' THEN 0
                ELSE len(string_split_regex(regexp_replace(message, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]'))
           END AS n_tokens
    FROM prepared
)
SELECT utterance_id, message, label, CAST(n_tokens AS INTEGER) AS n_tokens FROM counted WHERE n_tokens < 2
