-- One attempt per sale: PROCESADO first, then ENCONTRADO, then the rest; then the highest attempt id.
SELECT sale_id, attempt_id, state, coupon, payer_id
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY sale_id
           ORDER BY CASE state WHEN 'PROCESADO' THEN 0 WHEN 'ENCONTRADO' THEN 1 ELSE 2 END, attempt_id DESC) AS rn
  FROM coupon_attempts)
WHERE rn = 1
