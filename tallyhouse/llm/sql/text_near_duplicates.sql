WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 85 * (x.n_shingles + y.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(min(n_shingles), 0) AS n_shingles, min(other) AS component_id,
       min(other) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id)
GROUP BY doc_id
