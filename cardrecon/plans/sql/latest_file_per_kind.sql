-- Most recent successfully loaded payout file per kind.
SELECT kind, log_id, file_name,
       try_strptime(nullif(regexp_extract(file_name, '_([0-9]{8})[_.]', 1), ''), '%d%m%Y')::DATE AS file_date
FROM (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY log_id DESC) AS rn
      FROM file_log WHERE state = 'PROCESADO' AND kind IN ('LCN', 'LDN'))
WHERE rn = 1
