WITH RECURSIVE
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT row, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT row, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                                   lead(word, 4) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY row ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)),
postings AS MATERIALIZED (SELECT row, shingle, count(*) OVER (PARTITION BY row) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row, b.row AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.row <> b.row
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(row, doc_id) AS (
    SELECT row, doc_id FROM split
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links USING (row))
SELECT doc_id,
       (SELECT count(*) FROM postings WHERE postings.row = split.row) AS n_shingles,
       (SELECT min(reached.doc_id) FROM reached WHERE reached.row = split.row) AS component_id
FROM split
