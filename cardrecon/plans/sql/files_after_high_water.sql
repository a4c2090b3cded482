-- Payout files to load next (as of 2026-01-01): dated at least a day after the last loaded file of their kind.
WITH cands AS (
SELECT file_name, regexp_replace(file_name, '(?i)\.gz$', '') AS logical_name,
       regexp_matches(file_name, '(?i)\.gz$') AS gzipped, size_bytes, modified_at
FROM feed_files f
WHERE regexp_matches(file_name, '\.(dat|DAT)(\.[gG][zZ])?$')
  AND NOT EXISTS (
    SELECT 1 FROM file_log l
    WHERE l.state = 'PROCESADO' AND l.file_name = regexp_replace(f.file_name, '(?i)\.gz$', '')
      AND CAST(l.loaded_at AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2026-01-01')),
latest AS (
  SELECT kind, try_strptime(nullif(regexp_extract(file_name, '_([0-9]{8})[_.]', 1), ''), '%d%m%Y')::DATE AS file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY log_id DESC) AS rn
        FROM file_log WHERE state = 'PROCESADO' AND kind IN ('LCN', 'LDN')) WHERE rn = 1),
marks AS (
  SELECT k.kind, l.kind IS NOT NULL AS has_entry, l.file_date AS mark
  FROM (VALUES ('LCN'), ('LDN')) k(kind) LEFT JOIN latest l ON k.kind = l.kind),
dated AS (
  SELECT c.file_name, try_strptime(nullif(regexp_extract(c.logical_name, '_([0-9]{8})[_.]', 1), ''), '%d%m%Y')::DATE AS file_date
  FROM cands c)
SELECT m.kind, d.file_name, d.file_date
FROM dated d JOIN marks m ON starts_with(d.file_name, m.kind)
WHERE d.file_date IS NOT NULL
  AND CASE WHEN NOT m.has_entry THEN d.file_date >= DATE '2025-12-25' + 1
           WHEN m.mark IS NULL THEN true
           ELSE d.file_date >= m.mark + 1 END
