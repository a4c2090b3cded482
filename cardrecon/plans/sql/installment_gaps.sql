-- Credit sales whose reported installment numbers skip one below the highest reported.
WITH r AS (
  SELECT nullif(ltrim(trim(unique_no), '0'), '') AS sale_unique_no, installments, installment_no
  FROM payout_history
  WHERE kind = 'LCN' AND coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false)
    AND installment_no IS NOT NULL AND installment_no >= 1),
g AS (
  SELECT sale_unique_no, max(installments) AS installments, max(installment_no) AS highest_reported,
         list_sort(list_distinct(list(installment_no))) AS seen
  FROM r GROUP BY sale_unique_no)
SELECT sale_unique_no, installments, highest_reported, CAST(len(seen) AS INTEGER) AS reported,
       list_sort(list_filter(generate_series(1, highest_reported), lambda x: NOT list_contains(seen, x))) AS missing_installments
FROM g
WHERE len(list_filter(generate_series(1, highest_reported), lambda x: NOT list_contains(seen, x))) > 0
