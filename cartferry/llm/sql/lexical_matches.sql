WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT * FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
lengths AS (
    SELECT doc_id, count(*) OVER () AS documents,
        75 + 25 * sum(tf) * documents // sum(sum(tf)) OVER () AS m
    FROM counts GROUP BY doc_id),
gains AS (
    SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 12 * m)) AS gain
    FROM counts JOIN lengths USING (doc_id)),
scores AS (
    SELECT id AS item_id, doc_id, sum(gain)::BIGINT AS score
    FROM terms JOIN gains USING (term) WHERE is_item GROUP BY ALL HAVING score > 0)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 20
