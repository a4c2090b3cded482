-- Money sold in each month and received by the end of every later month, as known then.
WITH sold AS (
  SELECT date_trunc('month', sale_date)::DATE AS sale_month, kind, coalesce(sum(amount_minor), 0)::BIGINT AS sold_minor
  FROM (SELECT DISTINCT * FROM sale_history)
  WHERE kind IN ('CCN', 'CDN') AND sale_date <= DATE '2025-12-31'
  GROUP BY 1, 2),
months AS (
  SELECT sold.*, unnest(generate_series(sale_month, DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS by_month FROM sold),
lines AS (
  SELECT DISTINCT * REPLACE (CASE kind WHEN 'LCN' THEN 'CCN' WHEN 'LDN' THEN 'CDN' END AS kind) FROM payout_history)
SELECT m.sale_month, m.kind, m.by_month, m.sold_minor,
       coalesce((SELECT sum(l.amount_minor) FROM lines l
                 WHERE l.kind = m.kind AND date_trunc('month', l.sale_date) = m.sale_month
                   AND l.pay_date <= last_day(m.by_month) AND l.loaded_at::DATE <= last_day(m.by_month)), 0)::BIGINT AS received_minor
FROM months m
