-- uses: untranslated_texts
SELECT language, search_query, '[' || language || '>es] ' || search_query AS translated FROM untranslated_texts
