-- Owed after each credit installment, pro rata and cumulative.
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM (SELECT * FROM payout_history WHERE kind = 'LCN')),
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
x AS (
  SELECT *, CASE WHEN retention_code = '0000' THEN 1 ELSE installment_no END AS i1,
         CASE WHEN retention_code = '0000' THEN 1 ELSE installments END AS n1,
         CAST(round(CAST(amount_minor AS DECIMAL(20, 0)) / 100) AS BIGINT) AS inst,
         CAST(round(CAST(s_amount_minor AS DECIMAL(20, 0)) / 100) AS BIGINT) AS sale_r
  FROM pm),
y AS (SELECT *, CASE WHEN n1 IS NULL THEN 1 ELSE i1 END AS ic, coalesce(n1, 1) AS nc FROM x)
SELECT settlement_id, s_sale_id AS sale_id,
       CASE WHEN n1 IS NULL THEN 0
            ELSE (CASE WHEN CAST(round(CAST(coalesce(sale_r, inst * n1) AS DECIMAL(38, 10)) * (n1 - coalesce(i1, 0)) / n1) AS BIGINT) < 0 THEN 0 ELSE CAST(round(CAST(coalesce(sale_r, inst * n1) AS DECIMAL(38, 10)) * (n1 - coalesce(i1, 0)) / n1) AS BIGINT) END) END AS owed_prorata,
       CASE WHEN (CASE WHEN coalesce(sale_r, inst * nc) - ic * inst < 0 THEN 0 ELSE coalesce(sale_r, inst * nc) - ic * inst END) <= 1 THEN 0
            ELSE (CASE WHEN coalesce(sale_r, inst * nc) - ic * inst < 0 THEN 0 ELSE coalesce(sale_r, inst * nc) - ic * inst END) END AS owed_cumulative
FROM y
