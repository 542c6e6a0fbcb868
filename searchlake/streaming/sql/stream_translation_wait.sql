-- uses: described_records
SELECT language, search_query, first_searched_at, first_translated_at,
       CASE WHEN first_translated_at IS NOT NULL
            THEN greatest(first_translated_at::DATE - first_searched_at::DATE, 0)::INTEGER END AS wait_days
FROM (SELECT language, search_query, min(received_at) AS first_searched_at
      FROM described_records
      WHERE query_type = 'TEXT' AND supported AND search_query IS NOT NULL AND received_at IS NOT NULL
      GROUP BY ALL)
LEFT JOIN (SELECT source_lang, text, min(translated_at) AS first_translated_at
           FROM translations WHERE target_lang = 'es' AND translated IS NOT NULL GROUP BY ALL)
       ON source_lang = language AND text = search_query
