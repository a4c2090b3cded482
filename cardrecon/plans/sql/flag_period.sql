-- Archived payout lines sold or paid in November 2025 with an all-digit unique number.
SELECT settlement_id, kind, sold_in_period, paid_in_period
FROM (
  SELECT *, coalesce(sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30', false) AS sold_in_period,
         coalesce(pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30', false) AS paid_in_period
  FROM payout_history)
WHERE (sold_in_period OR paid_in_period) AND coalesce(regexp_matches(trim(unique_no), '^[0-9]+$'), false)
  AND (kind = 'LDN' OR (kind = 'LCN' AND pay_date IS NOT NULL))
