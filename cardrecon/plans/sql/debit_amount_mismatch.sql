-- Debit payouts matched by unique number whose amount differs from the sale's.
SELECT DISTINCT p.settlement_id, s.sale_id, p.amount_minor AS payout_minor, s.amount_minor AS sale_minor,
       p.amount_minor - s.amount_minor AS difference
FROM payout_history p JOIN sale_history s
  ON nullif(ltrim(trim(p.unique_no), '0'), '') = nullif(ltrim(trim(s.unique_no), '0'), '')
WHERE p.kind = 'LDN' AND s.kind = 'CDN' AND regexp_matches(trim(p.unique_no), '^[0-9]*[1-9][0-9]*$')
  AND p.amount_minor IS DISTINCT FROM s.amount_minor
