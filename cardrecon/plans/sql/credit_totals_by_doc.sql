-- Credit payouts received in November 2025 and still receivable, by document type.
WITH p AS (
  SELECT row_number() OVER () AS rid, settlement_id, kind, sale_date, amount_minor, unique_no, auth_code, pay_date, installment_no, installments, trim(unique_no) AS u,
         trim(auth_code) AS a, regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM payout_history
  WHERE kind = 'LCN' AND pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'),
s AS (
  SELECT sale_id, doc_type, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind,
         nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa
  FROM sale_history),
m AS (
  SELECT p.rid, s.sale_id, s.doc_type FROM p JOIN s ON p.kind = s.pkind AND nullif(ltrim(p.u, '0'), '') = s.su WHERE p.valid
  UNION ALL
  SELECT p.rid, s.sale_id, s.doc_type FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa WHERE p.u IS NOT NULL AND NOT p.valid),
pm AS (SELECT p.*, m.sale_id AS s_sale_id, m.doc_type AS s_doc_type FROM p LEFT JOIN m ON p.rid = m.rid),
f AS (
  SELECT *, row_number() OVER (
           PARTITION BY kind, coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false),
                        CASE WHEN coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false) THEN unique_no END,
                        CASE WHEN NOT coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false) THEN auth_code END,
                        CASE WHEN NOT coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false) THEN sale_date END
           ORDER BY pay_date DESC NULLS FIRST, installment_no DESC NULLS FIRST, settlement_id, s_sale_id) = 1 AS is_latest
  FROM pm)
SELECT coalesce(s_doc_type, 'Z5') || ' - Crédito' AS label,
       CAST(coalesce(sum(CAST(amount_minor AS DECIMAL(20, 0)) / 100), 0) AS DECIMAL(30, 2)) AS received,
       CAST(coalesce(sum(coalesce((installments - installment_no) * (CAST(amount_minor AS DECIMAL(20, 0)) / 100), 0)) FILTER (WHERE is_latest), 0) AS DECIMAL(30, 2)) AS receivable
FROM f GROUP BY 1
