-- Debit payout lines paid on 2025-12-20 not yet in history.
SELECT settlement_id, merchant_id, sale_date, pay_date, amount_minor, unique_no, auth_code
FROM payouts
WHERE kind = 'LDN' AND pay_date = DATE '2025-12-20'
  AND settlement_id NOT IN (SELECT settlement_id FROM payout_history WHERE settlement_id IS NOT NULL)
