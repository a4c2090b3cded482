-- Two or more failed attempts of one merchant with no success between them.
WITH merchant AS (
  SELECT sale_id, coalesce(min(staged), min(closed)) AS merchant_id
  FROM (SELECT sale_id, merchant_id AS staged, NULL AS closed FROM card_sales
        UNION ALL SELECT sale_id, NULL, merchant_id FROM sale_history)
  GROUP BY 1),
tried AS (
  SELECT a.attempt_id, a.sale_date, m.merchant_id, a.state = 'NO EXISTE' AS failed,
         count(*) FILTER (a.state <> 'NO EXISTE') OVER (PARTITION BY m.merchant_id ORDER BY a.sale_date, a.attempt_id) AS run
  FROM coupon_attempts a JOIN merchant m USING (sale_id)
  WHERE a.sale_date IS NOT NULL AND m.merchant_id IS NOT NULL AND a.state IN ('NO EXISTE', 'ENCONTRADO', 'PROCESADO'))
SELECT merchant_id, arg_min(attempt_id, (sale_date, attempt_id)) AS first_attempt_id, arg_max(attempt_id, (sale_date, attempt_id)) AS last_attempt_id,
       min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS attempts
FROM tried WHERE failed GROUP BY merchant_id, run HAVING count(*) > 1
