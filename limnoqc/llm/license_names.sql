WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), places AS (
    SELECT number, label, unnest([
        place FOR place IN range(len(words)) IF words[place + 1] = phrase[1]
    ]) AS place, words, phrase
    FROM texts JOIN phrases ON list_has_all(words, phrase)
), found AS (
    SELECT number, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS names
    FROM places WHERE words[place + 1 : place + len(phrase)] = phrase
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(names, '') AS base_labels
FROM texts LEFT JOIN found USING (number)
