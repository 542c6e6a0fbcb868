-- uses: described_report
SELECT local_date, country_iso, device, so, universo, language, query_type, search_query,
       coalesce(early_answer, search_query) AS old_translated, answer AS new_translated
FROM described_report
LEFT JOIN (SELECT source_lang, text, max(translated) AS early_answer
           FROM translations
           WHERE target_lang = 'es' AND (translated_at IS NULL OR translated_at < TIMESTAMP '2024-06-01')
           GROUP BY ALL)
       ON source_lang = language AND text = search_query
WHERE answer <> coalesce(early_answer, search_query)
