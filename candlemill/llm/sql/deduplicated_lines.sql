-- Each document without the lines that a later occurrence of a three-line window covers. Ids must be unique.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), runs AS (
    SELECT doc_id, place AS first_place, lead(place, 2) OVER following AS last_place,
        line || chr(10) || lead(line) OVER following || chr(10) || lead(line, 2) OVER following AS run
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW following AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM runs WHERE run IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, last_place + 1)) AS place FROM later
), removed AS (
    SELECT doc_id, count(*) AS n_removed_lines, count(DISTINCT span) AS n_spans
    FROM (SELECT doc_id, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span FROM covered)
    GROUP BY doc_id
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(n_spans, 0) AS n_spans
FROM documents LEFT JOIN remaining USING (doc_id) LEFT JOIN removed USING (doc_id)
