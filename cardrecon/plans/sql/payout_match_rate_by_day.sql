-- Matched versus unmatched archived payout lines per pay date and kind.
WITH p AS (
  SELECT row_number() OVER () AS rid, settlement_id, kind, sale_date, amount_minor, trim(unique_no) AS u,
         trim(auth_code) AS a, regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') AS valid
  FROM payout_history),
s AS (
  SELECT sale_id, CASE kind WHEN 'CCN' THEN 'LCN' WHEN 'CDN' THEN 'LDN' END AS pkind, sale_date, amount_minor,
         nullif(ltrim(trim(unique_no), '0'), '') AS su, trim(auth_code) AS sa
  FROM sale_history),
m AS (
  SELECT p.rid, s.sale_id FROM p JOIN s ON p.kind = s.pkind AND nullif(ltrim(p.u, '0'), '') = s.su
  WHERE p.valid
  UNION ALL
  SELECT p.rid, s.sale_id FROM p JOIN s ON p.kind = s.pkind AND p.a = s.sa AND p.sale_date = s.sale_date
  WHERE p.u IS NOT NULL AND NOT p.valid AND (p.kind = 'LCN' OR p.amount_minor = s.amount_minor)),
ids AS (SELECT DISTINCT p.settlement_id FROM p JOIN m ON p.rid = m.rid),
f AS (SELECT h.*, h.settlement_id IN (SELECT settlement_id FROM ids) AS matched FROM payout_history h)
SELECT pay_date, kind, count(*) AS lines, count(*) FILTER (WHERE matched) AS matched_lines,
       count(*) FILTER (WHERE NOT matched) AS unmatched_lines,
       CAST(coalesce(sum(amount_minor) FILTER (WHERE matched), 0) AS BIGINT) AS matched_minor,
       CAST(coalesce(sum(amount_minor) FILTER (WHERE NOT matched), 0) AS BIGINT) AS unmatched_minor,
       CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / count(*) AS match_rate
FROM f GROUP BY pay_date, kind
