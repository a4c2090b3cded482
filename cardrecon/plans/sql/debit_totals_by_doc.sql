-- Debit payouts of sales made in November 2025 by document type.
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM (SELECT * FROM payout_history WHERE kind = 'LDN' AND sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30')),
s AS (
  SELECT sale_id AS s_sale_id, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind,
         sale_date AS s_sale_date, amount_minor AS s_amount_minor, doc_type AS s_doc_type, unique_no AS s_unique_no,
         nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa
  FROM sale_history),
m AS (
  SELECT p.rid, s.* FROM p JOIN s ON p.kind = s.pkind AND nullif(ltrim(p.u, '0'), '') = s.su
  WHERE p.valid AND p.sale_date = s.s_sale_date AND (p.kind = 'LCN' OR p.amount_minor = s.s_amount_minor)
  UNION ALL
  SELECT p.rid, s.* FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa AND p.sale_date = s.s_sale_date
  WHERE p.u IS NOT NULL AND NOT p.valid AND (p.kind = 'LCN' OR p.amount_minor = s.s_amount_minor)),
pm AS (SELECT p.*, m.* EXCLUDE (rid) FROM p LEFT JOIN m ON p.rid = m.rid)
SELECT coalesce(s_doc_type, 'Z5') || ' - Débito' AS label,
       CAST(coalesce(sum(CAST(amount_minor AS DECIMAL(20, 0)) / 100), 0) AS DECIMAL(30, 2)) AS received,
       CAST(0 AS DECIMAL(30, 2)) AS receivable
FROM pm GROUP BY 1
