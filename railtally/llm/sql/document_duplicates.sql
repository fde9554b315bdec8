WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[first : first + 4], ' ')
        FOR first IN generate_series(1, greatest(1, len(words) - 4))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON found = one)
SELECT doc_id, n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
