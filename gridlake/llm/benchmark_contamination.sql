WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), phrases AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([words[start:start + 9] FOR start IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM (
        SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
            unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM phrases)) AS size FROM texts WHERE doc_id IS NOT NULL)
    ) JOIN phrases USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
