-- Report coupon of every staged payout line.
SELECT settlement_id,
       CASE WHEN regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') THEN nullif(ltrim(trim(unique_no), '0'), '')
            ELSE nullif(ltrim(trim(auth_code), '0'), '') END AS coupon,
       CASE WHEN regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') THEN nullif(ltrim(trim(unique_no), '0'), '')
            ELSE nullif(trim(auth_code), '') END AS coupon_zeros_kept
FROM payouts
