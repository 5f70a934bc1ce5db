-- Results whose text is unreadable or contradicts their number.
WITH parsed AS (
    SELECT *, regexp_full_match(text_value, ' *(ND|<[+-]?[0-9]+(\.[0-9]+)?) *') AS is_non_detect,
           regexp_full_match(text_value, ' *>?[+-]?[0-9]+(\.[0-9]+)?( J)? *') AS is_measurement
    FROM field_results
    WHERE text_value IS NOT NULL
)
SELECT loc_id, sample_num, storet_num, lab_id, text_value, value,
       CASE WHEN is_non_detect OR is_measurement
            THEN try_cast(regexp_extract(text_value, '[+-]?[0-9.]+') AS DOUBLE)
       END AS written_value,
       CASE WHEN NOT is_non_detect AND NOT is_measurement THEN 'unreadable'
            WHEN is_non_detect AND value IS NOT NULL THEN 'value_on_nondetect'
            WHEN is_measurement AND value IS NULL THEN 'value_missing'
            WHEN is_measurement AND value <> written_value THEN 'value_differs' END AS problem
FROM parsed
WHERE problem IS NOT NULL
