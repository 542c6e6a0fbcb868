-- uses: untranslated_texts
SELECT source_lang, text, max(t.translated) AS translated, 'table' AS origin
FROM translations t
WHERE target_lang = 'es' AND source_lang IS NOT NULL AND text IS NOT NULL AND t.translated IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT language, search_query, '[' || language || '>es] ' || search_query, 'model' FROM untranslated_texts
