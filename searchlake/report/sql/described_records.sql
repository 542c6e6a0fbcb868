SELECT local_date, country, section, search_query, searchs, sessions, received_at,
       CASE WHEN device IS NOT NULL THEN split_part(device, '-', 1) END AS device,
       CASE WHEN r.device IS NOT NULL THEN split_part(r.device, '-', 2) END AS so,
       lang AS language,
       coalesce(lang IN ('zh', 'nl', 'en', 'fr', 'de', 'hi', 'it', 'ja', 'ko', 'pl', 'pt', 'ru', 'es', 'sv'), false)
           AS supported,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?')
             AND (abs(try_cast(bare AS DOUBLE)) < 1e37 OR try_cast(bare AS DECIMAL(38, 0)) IS NOT NULL)
            THEN 'REFERENCE' ELSE 'TEXT' END AS query_type,
       CASE WHEN regexp_full_match(local_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND local_date >= '0001'
            THEN try_cast(local_date AS DATE) END AS search_day
FROM (SELECT *, trim(search_query, ' ') AS bare,
             CASE WHEN language IS NOT NULL THEN lower(trim(split_part(language, '_', 1), ' ')) END AS lang
      FROM search_records) r
