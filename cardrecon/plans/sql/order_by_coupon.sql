-- Position of each staged payout line in detail-report order.
WITH c AS (
  SELECT settlement_id, loaded_at,
         CASE WHEN regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') THEN nullif(ltrim(trim(unique_no), '0'), '')
              ELSE nullif(ltrim(trim(auth_code), '0'), '') END AS coupon
  FROM payouts)
SELECT settlement_id, coupon,
       row_number() OVER (ORDER BY CASE WHEN regexp_matches(coupon, '^[0-9]+$') THEN 0 ELSE 1 END,
                                   CASE WHEN regexp_matches(coupon, '^[0-9]+$') THEN CAST(coupon AS DECIMAL(38, 0)) END NULLS LAST,
                                   loaded_at DESC NULLS LAST, settlement_id) AS position
FROM c
