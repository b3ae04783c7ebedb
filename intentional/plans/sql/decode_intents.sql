-- Distinct parsed corpus labels with the intent of the same numeric label, if any.
WITH trimmed AS (
    SELECT regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM utterances
), parsed AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE)
                         WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS label
    FROM trimmed
)
SELECT p.label, i.name AS intent
FROM parsed p LEFT JOIN intents i ON CAST(i.label AS DOUBLE) = p.label AND NOT isnan(p.label)
WHERE p.label IS NOT NULL
