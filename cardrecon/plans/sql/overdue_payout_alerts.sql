-- Sales whose first payout line wasn't loaded within four days of the pay date.
WITH p AS (
  SELECT row_number() OVER () AS rid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM payout_history),
s AS (
  SELECT row_number() OVER () AS sid, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind,
         sale_date AS s_sale_date, amount_minor AS s_amount_minor, nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa,
         sale_id, kind AS s_kind, merchant_id AS s_merchant_id, pay_date AS s_pay_date
  FROM (SELECT DISTINCT * FROM sale_history)),
m AS (
  SELECT p.loaded_at, s.sid FROM p JOIN s ON p.kind = s.pkind AND nullif(ltrim(p.u, '0'), '') = s.su
  WHERE p.valid
  UNION ALL
  SELECT p.loaded_at, s.sid FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa AND p.sale_date = s.s_sale_date
  WHERE p.u IS NOT NULL AND NOT p.valid AND (p.kind = 'LCN' OR p.amount_minor = s.s_amount_minor)),
firsts AS (SELECT sid, min(loaded_at::DATE) AS first_line FROM m GROUP BY 1)
SELECT sale_id, s_kind AS kind, s_merchant_id AS merchant_id, s_amount_minor AS amount_minor, s_pay_date AS pay_date, s_pay_date + 4 AS alert_date,
       CASE WHEN first_line <= DATE '2025-12-31' THEN first_line END AS resolved_date
FROM s LEFT JOIN firsts USING (sid)
WHERE s_pay_date + 4 <= DATE '2025-12-31' AND (first_line IS NULL OR first_line > s_pay_date + 4)
