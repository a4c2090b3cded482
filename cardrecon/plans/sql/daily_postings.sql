-- Ledger postings of pay date 2025-11-14: the day's matched lines, one per group, summed per class and merchant.
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM (SELECT * FROM payout_history WHERE pay_date = DATE '2025-11-14' AND (kind = 'LCN' OR (kind = 'LDN' AND merchant_id IS NOT NULL AND merchant_id NOT IN (40009998))))),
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
d AS (
  SELECT *, row_number() OVER (PARTITION BY kind, unique_no, auth_code, sale_date, CASE WHEN kind = 'LDN' THEN amount_minor END
                               ORDER BY s_doc_type DESC NULLS FIRST, settlement_id DESC) AS rn
  FROM pm),
c AS (
  SELECT kind, merchant_id, amount_minor,
         CASE WHEN kind = 'LCN' THEN CASE WHEN coalesce(s_doc_type, 'Z5') IN ('Z5', 'ZA') THEN coalesce(s_doc_type, 'Z5') ELSE 'ZB' END
              ELSE CASE WHEN coalesce(s_doc_type, 'Z5') = 'ZC' THEN 'ZA' ELSE coalesce(s_doc_type, 'Z5') END END AS doc_class
  FROM d WHERE rn = 1),
g AS (
  SELECT kind, doc_class, merchant_id, CAST(coalesce(sum(trunc(amount_minor / 100)), 0) AS BIGINT) AS merchant_total
  FROM c GROUP BY ALL),
acc AS (SELECT * FROM (VALUES ('ZA', '41010001'), ('ZB', '41010002'), ('Z5', '41010005')) t(doc_class, offset_account))
SELECT g.kind, g.doc_class, g.merchant_id, g.merchant_total,
       CAST(CASE WHEN g.doc_class IN ('ZA', 'ZB') THEN g.merchant_total
                 ELSE sum(g.merchant_total) OVER (PARTITION BY g.kind, g.doc_class) END AS BIGINT) AS group_total,
       m.name AS merchant_name, m.bank, m.bank_account,
       coalesce(m.gl_account, CASE WHEN g.kind = 'LCN' THEN '11019999' END) AS merchant_account, acc.offset_account
FROM g LEFT JOIN merchants m ON g.merchant_id = m.merchant_id LEFT JOIN acc ON g.doc_class = acc.doc_class
