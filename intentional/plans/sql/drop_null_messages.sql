-- Utterances whose message is not null, all columns unchanged.
SELECT utterance_id, workspace_id, message, label, locale, created_at
FROM utterances
WHERE message IS NOT NULL
