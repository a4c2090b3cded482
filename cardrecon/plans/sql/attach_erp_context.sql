-- ERP document type and cost-centre membership of each staged sale.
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
  FROM card_sales s LEFT JOIN best b ON s.sale_id = b.sale_id LEFT JOIN erp e ON b.coupon_clean = e.op),
prof AS (
  SELECT *, CASE WHEN in_cost_center OR erp_doc_type = 'FA' OR career = 'SD' THEN 'SD' ELSE 'FICA' END AS profile FROM ctx)
SELECT sale_id, b_coupon_clean AS coupon_clean, erp_doc_type, coalesce(in_cost_center, false) AS in_cost_center FROM prof
