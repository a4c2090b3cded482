-- Closed credit sales of November 2025 joined to attempts on the coupon alone.
WITH s AS (
  SELECT *, CASE WHEN regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') THEN nullif(ltrim(trim(unique_no), '0'), '')
                 ELSE nullif(ltrim(trim(auth_code), '0'), '') END AS coupon
  FROM sale_history WHERE kind = 'CCN' AND sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30')
SELECT s.sale_id, s.sale_date, CAST(CAST(s.amount_minor AS DECIMAL(20, 0)) / 100 AS DECIMAL(15, 2)) AS amount,
       coalesce(s.installments, 1) AS installments, s.auth_code, s.coupon, s.doc_type, a.payer_id
FROM s LEFT JOIN coupon_attempts a ON nullif(ltrim(trim(a.coupon), '0'), '') = s.coupon
