WITH RECURSIVE docs AS ${document_words}, shingles AS (
    SELECT DISTINCT doc, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                   lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM (SELECT doc, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM docs)
    WINDOW w AS (PARTITION BY doc ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n
), sizes AS (
    SELECT doc, doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc) GROUP BY ALL
), overlaps_of_pairs AS (
    SELECT a.doc AS first, b.doc AS second, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM overlaps_of_pairs JOIN sizes a ON a.doc = first JOIN sizes b ON b.doc = second
    WHERE 100 * shared >= 75 * (a.size + b.size - shared) AND a.doc_id != b.doc_id
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, size AS n_shingles, component_id
FROM sizes
LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
