-- Credit sale and payout files dated 2025-12-01 to 2025-12-15.
SELECT file_name, file_date, kind FROM (
  SELECT file_name,
         try_strptime(nullif(regexp_extract(file_name, '_([0-9]{8})[_.]', 1), ''), '%d%m%Y')::DATE AS file_date,
         CASE WHEN strpos(file_name, '_') > 0 THEN upper(split_part(file_name, '_', 1)) END AS kind
  FROM feed_files WHERE regexp_matches(file_name, '\.(dat|DAT)(\.[gG][zZ])?$'))
WHERE file_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-15' AND kind IN ('CCN', 'LCN')
