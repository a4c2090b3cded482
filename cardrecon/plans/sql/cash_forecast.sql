-- Money still to come per month and payout kind after 2025-12-31.
WITH p AS (
  SELECT row_number() OVER () AS pid, *, trim(unique_no) AS u, trim(auth_code) AS a,
         regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM (SELECT DISTINCT * FROM payout_history)),
s AS (
  SELECT row_number() OVER () AS sid, *, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind,
         nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa
  FROM (SELECT DISTINCT * FROM sale_history)),
m AS (
  SELECT pid, sid, sale_id FROM p JOIN s ON p.kind = s.pkind AND ltrim(p.u, '0') = s.su WHERE valid
  UNION ALL
  SELECT pid, sid, sale_id FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa AND p.sale_date = s.sale_date
  WHERE u IS NOT NULL AND NOT valid AND (p.kind = 'LCN' OR p.amount_minor = s.amount_minor)),
i AS (
  SELECT *, unnest(range(1, CASE WHEN kind = 'CCN' AND installments BETWEEN 1 AND 99 THEN installments ELSE 1 END + 1)) AS number,
         CASE WHEN kind = 'CCN' AND installments BETWEEN 1 AND 99 THEN installments ELSE 1 END AS n
  FROM s WHERE kind IN ('CCN', 'CDN')),
due AS (
  SELECT pkind AS kind, CAST(pay_date + to_months(CAST(number - 1 AS INTEGER)) AS DATE) AS due, trunc(amount_minor / n) AS amount
  FROM i WHERE NOT EXISTS (SELECT 1 FROM m JOIN p USING (pid) WHERE m.sid = i.sid AND coalesce(p.installment_no, 1) = i.number)),
lines AS (
  SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month, kind, amount_minor AS announced, 0 AS unreported
  FROM p WHERE pay_date IS NULL OR pay_date > DATE '2025-12-31'
  UNION ALL
  SELECT CASE WHEN due > DATE '2025-12-31' THEN CAST(date_trunc('month', due) AS DATE) END, kind, 0, amount FROM due)
SELECT month, kind, CAST(coalesce(sum(announced), 0) AS BIGINT) AS announced_minor,
       CAST(coalesce(sum(unreported), 0) AS BIGINT) AS unreported_minor,
       CAST(coalesce(sum(announced), 0) + coalesce(sum(unreported), 0) AS BIGINT) AS total_minor
FROM lines GROUP BY month, kind
