-- uses: described_records
WITH queries AS (
    SELECT language, search_query, count(*) AS uses
    FROM described_records
    WHERE language IS NOT NULL AND length(search_query) >= 5 AND NOT regexp_matches(search_query, '[0-9]')
    GROUP BY ALL
), with_peers AS (
    -- Neighbours have the same first two or the same last two code points, and nearly the same length.
    SELECT * FROM queries
    WINDOW same_start AS (PARTITION BY language, left(search_query, 2) ORDER BY length(search_query) RANGE 1 PRECEDING),
           same_end AS (PARTITION BY language, right(search_query, 2) ORDER BY length(search_query) RANGE 1 PRECEDING)
    QUALIFY count(*) OVER same_start > 1 OR count(*) OVER same_end > 1
), deletions AS (
    SELECT language, md5(search_query) AS whole, i,
           md5(left(search_query, i - 1) || substr(search_query, i + 1)) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(search_query))) AS i FROM with_peers)
), neighbours AS (
    SELECT language, a.whole AS one, b.whole AS other FROM deletions a JOIN deletions b USING (language, i, rest)
    UNION SELECT language, whole, rest FROM deletions
    UNION SELECT language, rest, whole FROM deletions
)
SELECT q.language, q.search_query, q.uses, c.search_query AS correction, c.uses AS correction_uses
FROM neighbours n
JOIN queries q ON q.language = n.language AND md5(q.search_query) = one
JOIN queries c ON c.language = n.language AND md5(c.search_query) = other
QUALIFY row_number() OVER (PARTITION BY q.language, q.search_query ORDER BY c.uses DESC, c.search_query) = 1
    AND c.uses > q.uses
