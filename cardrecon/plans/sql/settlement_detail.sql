-- Detail of the staged credit payouts paid on 2025-12-20.
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM (SELECT * FROM (SELECT *, CASE WHEN kind = 'LCN' AND parent_merchant_id IS NOT NULL AND parent_merchant_id <> 99999999 THEN parent_merchant_id ELSE merchant_id END AS effective_merchant_id FROM payouts WHERE kind = 'LCN' AND pay_date = DATE '2025-12-20') WHERE effective_merchant_id IS NOT NULL AND effective_merchant_id NOT IN (40009998))),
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
pa AS (
  SELECT pm.*, a.attempt_id AS a_attempt_id, a.payer_id AS a_payer_id, a.response AS a_response
  FROM (SELECT *, CASE WHEN valid THEN nullif(ltrim(u, '0'), '') ELSE nullif(ltrim(a, '0'), '') END AS mcoupon FROM pm) pm
  LEFT JOIN coupon_attempts a ON nullif(ltrim(trim(a.coupon), '0'), '') = pm.mcoupon
       AND a.sale_date = pm.s_sale_date AND a.sale_id = pm.s_sale_id)
SELECT settlement_id, sale_date, pay_date, effective_merchant_id, mcoupon AS coupon,
       CAST(trunc(amount_minor / 100) AS BIGINT) AS units,
       CAST(CAST(amount_minor AS DECIMAL(20, 0)) / 100 * CASE kind WHEN 'LCN' THEN 0.0090 WHEN 'LDN' THEN 0.0058 ELSE 0 END AS DECIMAL(24, 6)) AS net_commission,
       CAST(CAST(CAST(amount_minor AS DECIMAL(20, 0)) / 100 * CASE kind WHEN 'LCN' THEN 0.0090 WHEN 'LDN' THEN 0.0058 ELSE 0 END AS DECIMAL(24, 6)) * 1.19 AS DECIMAL(28, 8)) AS gross_commission,
       CASE WHEN kind = 'LDN' THEN 1 ELSE installment_no END AS installment_no,
       CASE WHEN kind = 'LDN' THEN 1 ELSE installments END AS installments,
       coalesce(a_payer_id, '-') AS payer_id, auth_code, coalesce(s_doc_type, list_filter(list_transform(string_split(CASE WHEN json_type((CASE WHEN json_valid(a_response) THEN CASE json_type(a_response, '$.data') WHEN 'ARRAY' THEN json_extract(a_response, '$.data[0]') WHEN 'OBJECT' THEN json_extract(a_response, '$.data') END END), '$.TEXTO_EXPLICATIVO') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(a_response) THEN CASE json_type(a_response, '$.data') WHEN 'ARRAY' THEN json_extract(a_response, '$.data[0]') WHEN 'OBJECT' THEN json_extract(a_response, '$.data') END END), '$.TEXTO_EXPLICATIVO') END, '|'), lambda x: trim(x)), lambda x: x <> '')[1], 'Z5') AS doc_type,
       s_sale_id IS NOT NULL AND s_unique_no IS NOT NULL AS matched
FROM pa
