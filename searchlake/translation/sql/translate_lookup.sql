-- uses: described_records
SELECT language, search_query, q.target_lang,
       CASE WHEN search_query IS NULL THEN 'no_text' WHEN query_type = 'REFERENCE' THEN 'reference'
            WHEN NOT supported THEN 'unsupported' WHEN answer IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
       CASE WHEN outcome = 'hit' THEN answer ELSE search_query END AS translated
FROM (SELECT DISTINCT language, search_query, query_type, supported, unnest(['es', 'en']) AS target_lang
      FROM described_records) q
LEFT JOIN (SELECT source_lang, target_lang, text, max(translated) AS answer FROM translations GROUP BY ALL) t
       ON source_lang = language AND text = search_query AND t.target_lang = q.target_lang
