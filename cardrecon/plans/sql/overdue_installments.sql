-- Credit installments expected by 2025-11-30 that no payout line reports.
WITH r AS (
  SELECT *, nullif(ltrim(trim(unique_no), '0'), '') AS sale_unique_no,
         CASE WHEN kind = 'LCN' AND parent_merchant_id IS NOT NULL AND parent_merchant_id <> 99999999
              THEN parent_merchant_id ELSE merchant_id END AS effective_merchant_id
  FROM payout_history
  WHERE kind = 'LCN' AND coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false)
    AND installment_no IS NOT NULL),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_unique_no ORDER BY installment_no, settlement_id) AS rn FROM r)
  WHERE rn = 1),
e AS (
  SELECT b.sale_unique_no, b.effective_merchant_id, g.i AS installment_no, b.installments,
         CAST(b.pay_date + to_months(CAST(g.i - b.installment_no AS INTEGER)) AS DATE) AS expected_pay_date,
         CAST(trunc(b.amount_minor / 100) AS BIGINT) AS amount
  FROM b, LATERAL (SELECT unnest(generate_series(1, b.installments)) AS i) g
  WHERE b.installments > 1 AND b.pay_date IS NOT NULL)
SELECT sale_unique_no, effective_merchant_id, CAST(installment_no AS INTEGER) AS installment_no, installments,
       expected_pay_date, amount
FROM e
WHERE expected_pay_date <= DATE '2025-11-30'
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.sale_unique_no = e.sale_unique_no AND r.installment_no = e.installment_no)
