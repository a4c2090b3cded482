-- One fallback-guarded match per payout group, a missing document type winning (reported as Z5).
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM payout_history),
s AS (
  SELECT sale_id AS s_sale_id, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind,
         sale_date AS s_sale_date, amount_minor AS s_amount_minor, doc_type AS s_doc_type, unique_no AS s_unique_no,
         nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa
  FROM sale_history),
m AS (
  SELECT p.rid, s.* FROM p JOIN s ON p.kind = s.pkind AND nullif(ltrim(p.u, '0'), '') = s.su
  WHERE p.valid
  UNION ALL
  SELECT p.rid, s.* FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa AND p.sale_date = s.s_sale_date
  WHERE p.u IS NOT NULL AND NOT p.valid AND (p.kind = 'LCN' OR p.amount_minor = s.s_amount_minor)),
pm AS (SELECT p.*, m.* EXCLUDE (rid) FROM p LEFT JOIN m ON p.rid = m.rid)
SELECT kind, unique_no, auth_code, sale_date, amount_key, coalesce(s_doc_type, 'Z5') AS doc_type, settlement_id
FROM (
  SELECT *, CASE WHEN kind = 'LDN' THEN amount_minor END AS amount_key,
         row_number() OVER (PARTITION BY kind, unique_no, auth_code, sale_date, CASE WHEN kind = 'LDN' THEN amount_minor END
                            ORDER BY s_doc_type DESC NULLS FIRST, settlement_id DESC) AS rn
  FROM pm)
WHERE rn = 1
