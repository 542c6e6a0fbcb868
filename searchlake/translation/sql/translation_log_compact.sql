SELECT source_lang, target_lang, text, max(t.translated) AS translated, count(*) AS calls,
       count(*) - count(t.translated) AS failed_calls, count(DISTINCT t.translated) AS versions,
       max(translated_at) AS last_translated_at
FROM translations t
WHERE source_lang IS NOT NULL AND target_lang IS NOT NULL AND text IS NOT NULL
GROUP BY ALL
