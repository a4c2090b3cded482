-- Closed sales against what was paid by 2025-11-30 and what is still pending.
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
shared AS (SELECT pid, count(DISTINCT sale_id) > 1 AS shared FROM m GROUP BY pid),
f AS (
  SELECT sid, count(*) AS lines, count(*) FILTER (shared) AS shared_lines,
         coalesce(sum(amount_minor) FILTER (coalesce(pay_date <= DATE '2025-11-30', false)), 0) AS paid,
         coalesce(sum(amount_minor) FILTER (NOT coalesce(pay_date <= DATE '2025-11-30', false)), 0) AS pending
  FROM m JOIN shared USING (pid) JOIN p USING (pid) GROUP BY sid)
SELECT sale_id, kind, merchant_id, sale_date, amount_minor, coalesce(lines, 0) AS lines, coalesce(shared_lines, 0) AS shared_lines,
       CAST(coalesce(paid, 0) AS BIGINT) AS paid_minor, CAST(coalesce(pending, 0) AS BIGINT) AS pending_minor,
       CAST(amount_minor - coalesce(paid, 0) - coalesce(pending, 0) AS BIGINT) AS difference_minor
FROM s LEFT JOIN f USING (sid)
