-- Per-profile totals of 2025-12-20, both profiles always present, plus TOTAL.
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY CASE state WHEN 'PROCESADO' THEN 0 WHEN 'ENCONTRADO' THEN 1 ELSE 2 END,
                                 attempt_id DESC) AS rn
    FROM coupon_attempts) WHERE rn = 1),
erp AS (SELECT CAST(operation_no AS VARCHAR) AS op, min(erp_doc_type) AS erp_doc_type FROM erp_payments GROUP BY 1),
cc AS (SELECT DISTINCT cost_center FROM cost_centers),
ctx AS (
  SELECT s.*, b.coupon_clean AS b_coupon_clean, nullif(CASE WHEN json_type((CASE WHEN json_valid(b.response) THEN CASE json_type(b.response, '$.data') WHEN 'ARRAY' THEN json_extract(b.response, '$.data[0]') WHEN 'OBJECT' THEN json_extract(b.response, '$.data') END END), '$.CARRERA') = 'VARCHAR' THEN json_extract_string((CASE WHEN json_valid(b.response) THEN CASE json_type(b.response, '$.data') WHEN 'ARRAY' THEN json_extract(b.response, '$.data[0]') WHEN 'OBJECT' THEN json_extract(b.response, '$.data') END END), '$.CARRERA') END, '') AS career, e.erp_doc_type,
         s.cost_center IS NOT NULL AND s.cost_center IN (SELECT cost_center FROM cc) AS in_cost_center
  FROM (SELECT * FROM card_sales WHERE sale_date = DATE '2025-12-20' AND merchant_id IS NOT NULL AND merchant_id NOT IN (40009998)) s LEFT JOIN best b ON s.sale_id = b.sale_id LEFT JOIN erp e ON b.coupon_clean = e.op),
prof AS (
  SELECT *, CASE WHEN in_cost_center OR erp_doc_type = 'FA' OR career = 'SD' THEN 'SD' ELSE 'FICA' END AS profile FROM ctx),
agg AS (
  SELECT profile, count(*) AS sales_count, CAST(coalesce(sum(trunc(amount_minor / 100)), 0) AS BIGINT) AS sales_units,
         count(*) FILTER (WHERE status IN ('ENCONTRADO', 'PROCESADO')) AS approved_count,
         CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE status IN ('ENCONTRADO', 'PROCESADO')), 0) AS BIGINT) AS approved_units,
         CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE kind = 'CDN'), 0) AS BIGINT) AS debit_units,
         CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE kind = 'CCN'), 0) AS BIGINT) AS credit_units FROM prof GROUP BY profile
  UNION ALL
  SELECT 'TOTAL', count(*) AS sales_count, CAST(coalesce(sum(trunc(amount_minor / 100)), 0) AS BIGINT) AS sales_units,
         count(*) FILTER (WHERE status IN ('ENCONTRADO', 'PROCESADO')) AS approved_count,
         CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE status IN ('ENCONTRADO', 'PROCESADO')), 0) AS BIGINT) AS approved_units,
         CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE kind = 'CDN'), 0) AS BIGINT) AS debit_units,
         CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE kind = 'CCN'), 0) AS BIGINT) AS credit_units FROM prof),
names AS (SELECT * FROM (VALUES ('SD'), ('FICA'), ('TOTAL')) t(profile))
SELECT n.profile, coalesce(sales_count, 0) AS sales_count, coalesce(sales_units, 0) AS sales_units,
       coalesce(approved_count, 0) AS approved_count, coalesce(approved_units, 0) AS approved_units,
       coalesce(debit_units, 0) AS debit_units, coalesce(credit_units, 0) AS credit_units
FROM names n LEFT JOIN agg a ON n.profile = a.profile
