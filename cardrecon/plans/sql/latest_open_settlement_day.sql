-- Latest credit pay date before 2025-12-25 still in staging.
SELECT max(pay_date) AS open_day, max(pay_date) IS NOT NULL AS has_open
FROM payouts
WHERE kind = 'LCN' AND pay_date < DATE '2025-12-25'
