-- Period sales, received and receivable per card kind for November 2025.
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM (SELECT * FROM payout_history WHERE kind IN ('LCN', 'LDN'))),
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
fm AS (
  SELECT kind,
         sum(CAST(s_amount_minor AS DECIMAL(20, 0)) / 100) FILTER (WHERE coalesce(regexp_matches(trim(unique_no), '^[0-9]+$'), false) AND s_sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30') AS sales,
         sum(CAST(amount_minor AS DECIMAL(20, 0)) / 100) FILTER (WHERE kind = 'LDN' AND pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30') AS debit_received
  FROM pm GROUP BY kind),
cr AS (
  SELECT 'LCN' AS kind, sum(CAST(amount_minor AS DECIMAL(20, 0)) / 100) AS credit_received,
         sum(coalesce((installments - installment_no) * (CAST(amount_minor AS DECIMAL(20, 0)) / 100), 0)) AS credit_receivable
  FROM payout_history WHERE kind = 'LCN' AND coalesce(regexp_matches(trim(unique_no), '^[0-9]+$'), false) AND pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'),
k AS (SELECT * FROM (VALUES ('LCN'), ('LDN')) t(kind))
SELECT k.kind, CAST(coalesce(fm.sales, 0) AS DECIMAL(30, 2)) AS sales,
       CAST(coalesce(CASE WHEN k.kind = 'LCN' THEN cr.credit_received ELSE fm.debit_received END, 0) AS DECIMAL(30, 2)) AS received,
       CAST(CASE WHEN k.kind = 'LCN' THEN coalesce(cr.credit_receivable, 0)
                 ELSE greatest(0, coalesce(fm.sales, 0) - coalesce(fm.debit_received, 0)) END AS DECIMAL(30, 2)) AS receivable
FROM k LEFT JOIN fm ON k.kind = fm.kind LEFT JOIN cr ON k.kind = cr.kind
