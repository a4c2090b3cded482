-- Matched payouts with the coupon attempts of their sale.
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
pa AS (
  SELECT pm.*, a.attempt_id AS a_attempt_id, a.payer_id AS a_payer_id, a.response AS a_response
  FROM (SELECT *, CASE WHEN valid THEN nullif(ltrim(u, '0'), '') ELSE nullif(ltrim(a, '0'), '') END AS mcoupon FROM pm) pm
  LEFT JOIN coupon_attempts a ON nullif(ltrim(trim(a.coupon), '0'), '') = pm.mcoupon
       AND a.sale_date = pm.s_sale_date AND a.sale_id = pm.s_sale_id)
SELECT settlement_id, s_sale_id AS sale_id, a_attempt_id AS attempt_id, a_payer_id AS payer_id, a_response AS response FROM pa
