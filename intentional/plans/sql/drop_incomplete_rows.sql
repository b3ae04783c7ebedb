-- Rows with no null in any column and a non-NaN label after the cast.
WITH trimmed AS (
    SELECT *, regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
    FROM utterances
), parsed AS (
    SELECT utterance_id, workspace_id, message, locale, created_at,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE)
                WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS label
    FROM trimmed
)
SELECT utterance_id, workspace_id, message, label, locale, created_at
FROM parsed
WHERE message IS NOT NULL AND utterance_id IS NOT NULL AND workspace_id IS NOT NULL
  AND locale IS NOT NULL AND created_at IS NOT NULL AND label IS NOT NULL AND NOT isnan(label)
