WITH RECURSIVE letters(letter) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), beginnings(applied) AS (
    SELECT ''
    UNION ALL
    SELECT applied || letter FROM beginnings JOIN letters ON NOT contains(applied, letter)
), steps AS (
    SELECT applied AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM beginnings WHERE length(applied) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, concat(
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', ''),
               if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), fates AS (
    SELECT *, filter_order[step] AS letter, coalesce(list_min([
        place FOR place IN [1, 2, 3, 4, 5] IF contains(failed, filter_order[place])
    ]), 6) AS removed_at
    FROM judged, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (removed_at = step AND is_good) AS good_lost,
           count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counts
