-- Credit treasury statement for November 2025.
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM (SELECT *, coalesce(sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30', false) AS sold_in_period, coalesce(pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30', false) AS paid_in_period FROM payout_history WHERE kind = 'LCN' AND pay_date IS NOT NULL AND coalesce(regexp_matches(trim(unique_no), '^[0-9]+$'), false)) WHERE sold_in_period OR paid_in_period),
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
       AND a.sale_date = pm.s_sale_date AND a.sale_id = pm.s_sale_id),
w AS (
  SELECT pa.*, wo.order_ref AS w_order_ref FROM pa LEFT JOIN web_orders wo
    ON CASE WHEN regexp_matches(trim(pa.unique_no), '^[0-9]+$') THEN TRY_CAST(trim(pa.unique_no) AS DECIMAL(38, 0)) END
     = CASE WHEN regexp_matches(trim(wo.session_id), '^[0-9]+$') THEN TRY_CAST(trim(wo.session_id) AS DECIMAL(38, 0)) END),
x AS (
  SELECT w.*, CASE WHEN retention_code = '0000' THEN 1 ELSE installment_no END AS i_eff,
         CASE WHEN retention_code = '0000' THEN 1 ELSE installments END AS n_eff,
         CAST(round(CAST(amount_minor AS DECIMAL(20, 0)) / 100) AS BIGINT) AS inst,
         CAST(round(CAST(s_amount_minor AS DECIMAL(20, 0)) / 100) AS BIGINT) AS sale_r
  FROM w)
SELECT settlement_id, s_sale_id AS sale_id,
       CASE WHEN valid THEN nullif(ltrim(u, '0'), '') ELSE nullif(a, '') END AS coupon,
       auth_code, sale_date, pay_date, coalesce(a_payer_id, w_order_ref) AS payer_id,
       coalesce(s_doc_type, list_filter(list_transform(string_split(CASE WHEN json_type((CASE WHEN json_valid(a_response) THEN CASE json_type(a_response, '$.data') WHEN 'ARRAY' THEN json_extract(a_response, '$.data[0]') WHEN 'OBJECT' THEN json_extract(a_response, '$.data') END END), '$.TEXTO_EXPLICATIVO') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(a_response) THEN CASE json_type(a_response, '$.data') WHEN 'ARRAY' THEN json_extract(a_response, '$.data[0]') WHEN 'OBJECT' THEN json_extract(a_response, '$.data') END END), '$.TEXTO_EXPLICATIVO') END, '|'), lambda x: trim(x)), lambda x: x <> '')[1], 'Z5') AS doc_type, sold_in_period, paid_in_period, installment_no, installments,
       coalesce(sale_r, inst * installments) AS sale_total,
       CASE WHEN pay_date > DATE '2025-11-30' THEN 0 ELSE inst END AS amount,
       CASE WHEN paid_in_period THEN CASE WHEN pay_date > DATE '2025-11-30' THEN 0 ELSE inst END ELSE 0 END AS paid,
       installments - installment_no AS remaining,
       CASE WHEN n_eff IS NULL THEN 0
            ELSE (CASE WHEN CAST(round(CAST(coalesce(sale_r, inst * n_eff) AS DECIMAL(38, 10)) * (n_eff - coalesce(i_eff, 0)) / n_eff) AS BIGINT) < 0 THEN 0 ELSE CAST(round(CAST(coalesce(sale_r, inst * n_eff) AS DECIMAL(38, 10)) * (n_eff - coalesce(i_eff, 0)) / n_eff) AS BIGINT) END) END AS owed
FROM x
