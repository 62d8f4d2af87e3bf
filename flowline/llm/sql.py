"""DuckDB reference queries defining the expected output of the corpus jobs expressible in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS n, unnest(range(len(words))) AS place,
                 unnest(words) AS word FROM texts)
), windows AS (
    SELECT id AS item_id, place AS item_place, word, ahead AS wording, least(13, n) AS width
    FROM places WHERE is_item AND place + width <= n
), occurrences AS (
    SELECT id, item_id, place, item_place, width FROM places JOIN windows USING (word)
    WHERE NOT is_item AND starts_with(ahead, wording)
), hits AS (
    SELECT id, word, word - row_number() OVER (PARTITION BY id ORDER BY word) AS run
    FROM (SELECT DISTINCT id, unnest(range(place, place + width)) AS word FROM occurrences)
), spans AS (
    SELECT id, sum(stop - start)::BIGINT AS n_hit,
           list({'start': start, 'end': stop} ORDER BY start) AS hit_spans
    FROM (SELECT id, min(word) AS start, max(word) + 1 AS stop FROM hits GROUP BY id, run)
    GROUP BY id
), items AS (
    SELECT id, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids FROM occurrences GROUP BY id
), matches AS (
    SELECT id, max(place + width) - min(place) AS size, min(place) AS longest_start,
           item_id::VARCHAR AS longest_item_id, min(item_place) AS longest_item_start
    FROM (SELECT *, place - row_number() OVER (
              PARTITION BY id, item_id, place - item_place ORDER BY place) AS run FROM occurrences)
    GROUP BY id, item_id, place - item_place, run
), longest AS (
    SELECT DISTINCT ON (id) * FROM matches
    ORDER BY id, size DESC, longest_start, longest_item_id, longest_item_start
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated,
       coalesce(hit_spans, []) AS hit_spans, coalesce(size, 0) AS longest_words,
       longest_start, longest_item_id, longest_item_start
FROM texts LEFT JOIN spans USING (id) LEFT JOIN items USING (id) LEFT JOIN longest USING (id)
WHERE NOT is_item
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS place,
                 unnest(words) AS word FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= n
), sets AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), postings AS (
    SELECT * FROM shingles JOIN sets USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
