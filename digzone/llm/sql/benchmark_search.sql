WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM document_terms),
counts AS (SELECT doc_id, term, count(*) AS tf FROM document_terms GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, documents),
lengths AS (
    SELECT doc_id, 75 + (25 * count(*) * documents) // terms AS factor
    FROM document_terms, corpus GROUP BY doc_id, documents, terms),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 12 * factor)))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
