-- Logical name, gzip flag, date and kind of every landing file.
SELECT file_name,
       regexp_replace(file_name, '(?i)\.gz$', '') AS logical_name,
       regexp_matches(file_name, '(?i)\.gz$') AS gzipped,
       try_strptime(nullif(regexp_extract(file_name, '_([0-9]{8})[_.]', 1), ''), '%d%m%Y')::DATE AS file_date,
       CASE WHEN strpos(file_name, '_') > 0 THEN upper(split_part(file_name, '_', 1)) END AS kind
FROM feed_files
