WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, words FROM worded
), places AS (
    SELECT id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM numbered
), shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT id, count(*) AS size FROM shingles GROUP BY id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.id AS one, b.id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.id = one
    JOIN sizes b ON b.id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reached AS (
    SELECT id, doc_id AS reached_id FROM numbered
    UNION
    SELECT other, reached_id FROM reached JOIN links ON id = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id
FROM numbered JOIN reached USING (id) LEFT JOIN sizes USING (id)
GROUP BY id, doc_id, size
