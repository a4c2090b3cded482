-- Each sale group's latest reported installment (NULL pay date and NULL installment rank highest).
SELECT kind, g_unique AS unique_no, g_auth AS auth_code, g_date AS sale_date, settlement_id, pay_date, installment_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, g_valid, g_unique, g_auth, g_date
                               ORDER BY pay_date DESC NULLS FIRST, installment_no DESC NULLS FIRST, settlement_id) AS rn
  FROM (SELECT *, coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false) AS g_valid,
               CASE WHEN coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false) THEN unique_no END AS g_unique,
               CASE WHEN NOT coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false) THEN auth_code END AS g_auth,
               CASE WHEN NOT coalesce(regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$'), false) THEN sale_date END AS g_date
        FROM payout_history))
WHERE rn = 1
