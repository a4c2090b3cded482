-- Payout-to-sale pairs under (U OR A) AND G.
WITH p AS (
  SELECT row_number() OVER () AS rid, settlement_id, kind, sale_date, amount_minor, trim(unique_no) AS u,
         trim(auth_code) AS a, regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM payout_history),
s AS (
  SELECT sale_id, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind, sale_date, amount_minor,
         nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa
  FROM sale_history),
m AS (
  SELECT p.rid, s.sale_id FROM p JOIN s ON p.kind = s.pkind AND nullif(ltrim(p.u, '0'), '') = s.su
     AND p.sale_date = s.sale_date
  WHERE p.valid AND (p.kind = 'LCN' OR p.amount_minor = s.amount_minor)
  UNION ALL
  SELECT p.rid, s.sale_id FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa AND p.sale_date = s.sale_date
  WHERE p.u IS NOT NULL AND NOT p.valid AND (p.kind = 'LCN' OR p.amount_minor = s.amount_minor))
SELECT p.settlement_id, m.sale_id FROM p LEFT JOIN m ON p.rid = m.rid
