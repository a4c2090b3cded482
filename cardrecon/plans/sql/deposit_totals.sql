-- Expected bank deposits per pay date in November 2025.
SELECT p.pay_date, 'LDN' AS card_type, p.merchant_id, m.name AS merchant_name, m.bank, m.bank_account,
       CAST(coalesce(sum(CAST(p.amount_minor AS DECIMAL(20, 0)) / 100), 0) AS DECIMAL(30, 2)) AS amount
FROM payout_history p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
WHERE p.kind = 'LDN' AND p.pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  AND p.merchant_id IS NOT NULL AND p.merchant_id NOT IN (40009998)
GROUP BY p.pay_date, p.merchant_id, m.name, m.bank, m.bank_account
UNION ALL
SELECT pay_date, 'LCN', NULL, NULL, NULL, NULL, CAST(trunc(coalesce(sum(amount_minor), 0) / 100) AS DECIMAL(30, 2))
FROM payout_history
WHERE kind = 'LCN' AND pay_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
GROUP BY pay_date
