-- uses: spelling_corrections, translate_lookup
SELECT s.language, s.search_query, uses, correction, meant.translated
FROM spelling_corrections s
JOIN translate_lookup own ON own.language = s.language AND own.search_query = s.search_query
JOIN translate_lookup meant ON meant.language = s.language AND meant.search_query = correction
WHERE own.target_lang = 'es' AND own.outcome = 'miss' AND meant.target_lang = 'es' AND meant.outcome = 'hit'
