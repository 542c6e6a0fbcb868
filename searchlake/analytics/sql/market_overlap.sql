-- uses: search_report
WITH shares AS (
    SELECT country_iso, search_query_translated,
           sum(searchs) / sum(sum(searchs)) OVER (PARTITION BY country_iso) AS share
    FROM search_report
    WHERE country_iso IS NOT NULL AND search_query_translated IS NOT NULL
    GROUP BY country_iso, search_query_translated
    HAVING sum(searchs) > 0
)
SELECT a.country_iso AS country_a, b.country_iso AS country_b, count(*) AS shared_texts,
       sum(least(a.share, b.share)) AS overlap
FROM shares a JOIN shares b USING (search_query_translated)
WHERE a.country_iso < b.country_iso
GROUP BY ALL
