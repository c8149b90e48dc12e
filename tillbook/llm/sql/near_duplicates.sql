-- Every pair that shares a shingle is compared, so this suits small tables only.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id,
           list_distinct([
               array_to_string(words[place:place + 4], ' ')
               FOR place IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
           ]) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other_id
)
SELECT doc_id, max(len(shingles)) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
