-- Results whose entries differ in their text.
SELECT loc_id, sample_num, storet_num, count(*) AS row_count,
       count(DISTINCT [text_value]) AS text_count,
       string_agg(DISTINCT text_value, ' | ' ORDER BY text_value) AS texts,
       min(value) AS min_value, max(value) AS max_value, count(DISTINCT lab_id) AS lab_count
FROM field_results
WHERE sample_num IS NOT NULL
GROUP BY ALL
HAVING text_count > 1
