-- Every place where the words of one of the four commonest licence notices stand in a row.
WITH notices(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
        ('cc by', 'cc-by'), ('mit license', 'mit')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM split
), places AS (
    SELECT doc_id, word_no, label
    FROM (
        SELECT *, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
        FROM numbered
    ) JOIN notices ON starts_with(ahead, phrase || ' ')
)
SELECT doc_id, n_words, count(word_no) AS n_base, min(word_no) AS first_word, max(word_no) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
