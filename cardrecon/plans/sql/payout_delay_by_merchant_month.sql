-- Monthly sale-to-first-payout delay per card kind and merchant; late means more than 30 days.
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month, kind, merchant_id, count(*) AS lines,
       avg(pay_date - sale_date) AS avg_delay_days, max(pay_date - sale_date) AS max_delay_days,
       count(*) FILTER (WHERE pay_date - sale_date > 30) AS late_lines
FROM payout_history
WHERE (kind = 'LDN' OR (kind = 'LCN' AND (installment_no IS NULL OR installment_no = 1)))
  AND pay_date IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
