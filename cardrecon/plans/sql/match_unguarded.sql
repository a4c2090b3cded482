-- Pairs under U OR A for the credit payouts paid in November 2025.
WITH p AS (
  SELECT row_number() OVER () AS rid, settlement_id, kind, sale_date, amount_minor, trim(unique_no) AS u,
         trim(auth_code) AS a, regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM payout_history
  WHERE kind = 'LCN' AND pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'),
s AS (
  SELECT sale_id, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind,
         nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa
  FROM sale_history),
m AS (
  SELECT p.rid, s.sale_id FROM p JOIN s ON p.kind = s.pkind AND nullif(ltrim(p.u, '0'), '') = s.su WHERE p.valid
  UNION ALL
  SELECT p.rid, s.sale_id FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa WHERE p.u IS NOT NULL AND NOT p.valid)
SELECT p.settlement_id, m.sale_id FROM p LEFT JOIN m ON p.rid = m.rid
