-- Every distinct raw label text with its parsed value and row count.
WITH g AS (
    SELECT label AS label_text, count(*) AS n_rows FROM utterances GROUP BY label
), trimmed AS (
    SELECT *, regexp_replace(label_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM g
)
SELECT label_text,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE)
            WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS label,
       n_rows
FROM trimmed
