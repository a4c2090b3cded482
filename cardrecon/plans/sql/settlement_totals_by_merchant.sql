-- Staged credit payouts of 2025-12-20 per effective merchant.
SELECT effective_merchant_id, count(*) AS payouts, CAST(sum(trunc(amount_minor / 100)) AS BIGINT) AS units
FROM (
  SELECT *, CASE WHEN kind = 'LCN' AND parent_merchant_id IS NOT NULL AND parent_merchant_id <> 99999999
                 THEN parent_merchant_id ELSE merchant_id END AS effective_merchant_id
  FROM payouts WHERE kind = 'LCN' AND pay_date = DATE '2025-12-20')
WHERE effective_merchant_id IS NOT NULL AND effective_merchant_id NOT IN (40009998)
GROUP BY effective_merchant_id
