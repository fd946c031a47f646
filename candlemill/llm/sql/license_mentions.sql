-- Where each document names one of four licences, found by trying every place.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
), passages AS (
    SELECT row_no, place,
        concat_ws(' ', word, lead(word) OVER following, lead(word, 2) OVER following, lead(word, 3) OVER following) AS passage
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW following AS (PARTITION BY row_no ORDER BY place)
), phrases (phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'), ('mit license', 'mit')
), found AS (
    SELECT row_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM passages JOIN phrases ON starts_with(passage || ' ', phrase || ' ')
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (row_no)
