-- Label text trimmed of ASCII white space and read as a decimal number; 'NaN' is NaN.
WITH trimmed AS (
    SELECT utterance_id, label AS label_text,
           regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
    FROM utterances
)
SELECT utterance_id, label_text,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE)
            WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS label
FROM trimmed
