-- Independent data-quality counts over every utterance.
WITH trimmed AS (
    SELECT *, regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM utterances
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE)
                   WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS v
    FROM trimmed
)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE message IS NULL) AS n_null_message,
       count(*) FILTER (WHERE message = '') AS n_empty_message,
       count(*) FILTER (WHERE message <> '' AND regexp_full_match(message, '[ \t\n\x0B\f\r]+')) AS n_blank_message,
       count(*) FILTER (WHERE regexp_matches(message, '[\n\r]')) AS n_multiline,
       count(*) FILTER (WHERE regexp_matches(message, '[^\x00-\x7F]')) AS n_non_ascii,
       count(*) FILTER (WHERE label IS NULL) AS n_null_label,
       count(*) FILTER (WHERE label IS NOT NULL AND NOT coalesce(NOT isnan(v) AND NOT isinf(v) AND v >= 0 AND v = floor(v), false)) AS n_bad_label,
       count(*) FILTER (WHERE locale IS NULL) AS n_null_locale
FROM parsed
