WITH texts AS (
    SELECT doc_id, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(content, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
), windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place,
           unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) || ' '
               || unnest(words[4:]) || ' ' || unnest(words[5:]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
