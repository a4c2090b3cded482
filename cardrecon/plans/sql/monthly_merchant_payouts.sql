-- Monthly payout volume per card kind and effective merchant; identical rows count once.
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month, kind,
       CASE WHEN kind = 'LCN' AND parent_merchant_id IS NOT NULL AND parent_merchant_id <> 99999999
            THEN parent_merchant_id ELSE merchant_id END AS effective_merchant_id,
       count(*) AS lines, CAST(sum(amount_minor) AS BIGINT) AS amount_minor,
       count(DISTINCT nullif(ltrim(trim(unique_no), '0'), '')) AS sales
FROM (SELECT DISTINCT * FROM payout_history WHERE pay_date IS NOT NULL)
GROUP BY ALL
