-- Unpaid sales that could explain payout lines without a sale.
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
pm AS (SELECT p.*, m.* EXCLUDE (rid) FROM p LEFT JOIN m ON p.rid = m.rid),
lines AS (
  SELECT settlement_id, CASE kind WHEN 'LCN' THEN 'CCN' WHEN 'LDN' THEN 'CDN' END AS kind, merchant_id, sale_date, amount_minor, a
  FROM p WHERE settlement_id NOT IN (SELECT settlement_id FROM pm WHERE s_sale_id IS NOT NULL)),
unpaid AS (
  SELECT *, amount_minor // CASE WHEN kind = 'CCN' AND installments >= 1 THEN installments ELSE 1 END AS share
  FROM sale_history WHERE sale_id NOT IN (SELECT s_sale_id FROM pm WHERE s_sale_id IS NOT NULL)),
pairs AS (
  SELECT l.settlement_id, s.sale_id, coalesce(bool_or(l.a = trim(s.auth_code)), false) AS same_auth
  FROM lines l JOIN unpaid s ON l.kind = s.kind AND l.merchant_id = s.merchant_id AND l.amount_minor = s.share
   AND abs(l.sale_date - s.sale_date) <= 1
  GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY settlement_id) AS candidates FROM pairs
