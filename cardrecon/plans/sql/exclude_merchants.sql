-- Staged payouts kept after dropping excluded effective merchants.
SELECT settlement_id, effective_merchant_id
FROM (
  SELECT settlement_id,
         CASE WHEN kind = 'LCN' AND parent_merchant_id IS NOT NULL AND parent_merchant_id <> 99999999
              THEN parent_merchant_id ELSE merchant_id END AS effective_merchant_id
  FROM payouts)
WHERE effective_merchant_id IS NOT NULL AND effective_merchant_id NOT IN (40009998)
