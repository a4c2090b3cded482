-- Commission charged and expected per month, payout kind and merchant.
WITH p AS (SELECT DISTINCT * FROM payout_history),
c AS (SELECT DISTINCT * FROM payout_commissions),
j AS (
  SELECT p.settlement_id AS line, p.kind, p.pay_date, p.amount_minor, c.settlement_id AS charge,
         CASE WHEN p.kind = 'LCN' AND p.parent_merchant_id <> 99999999 THEN p.parent_merchant_id ELSE p.merchant_id END AS merchant_id,
         coalesce(c.commission_minor, 0) - coalesce(c.refund_minor, 0) AS charged_minor
  FROM p FULL JOIN c ON p.settlement_id = c.settlement_id),
r AS (
  SELECT j.*, coalesce((SELECT m.rate FROM merchant_rates m
                        WHERE m.merchant_id = j.merchant_id AND m.kind = j.kind AND m.valid_from <= j.pay_date
                        ORDER BY m.valid_from DESC, m.rate_id DESC LIMIT 1),
                       CASE j.kind WHEN 'LCN' THEN 0.0090 WHEN 'LDN' THEN 0.0058 ELSE 0 END) AS rate
  FROM j),
g AS (
  SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month, kind, merchant_id, count(line) AS lines,
         count(line) FILTER (charge IS NULL) AS unbilled_lines,
         CAST(CAST(sum(charged_minor) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS charged,
         CAST(coalesce(sum(CAST(amount_minor AS DECIMAL(18, 0)) * CAST(rate AS DECIMAL(6, 5)) * 0.0119)
                       FILTER (line IS NOT NULL AND charge IS NOT NULL), 0) AS DECIMAL(28, 9)) AS expected
  FROM r GROUP BY ALL)
SELECT *, CAST(charged - expected AS DECIMAL(28, 9)) AS difference FROM g
