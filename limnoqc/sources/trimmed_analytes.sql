-- Analytes with their name stripped of outer Unicode white space.
SELECT *, regexp_replace(anl_short, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS parameter
FROM analytes
