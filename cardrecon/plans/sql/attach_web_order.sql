-- Archived payouts with the web sessions whose all-digit id equals their all-digit unique number.
WITH p AS (SELECT row_number() OVER () AS rid, settlement_id,
                  CASE WHEN regexp_matches(trim(unique_no), '^[0-9]+$') THEN TRY_CAST(trim(unique_no) AS DECIMAL(38, 0)) END AS k
           FROM payout_history),
w AS (SELECT session_id, order_ref,
             CASE WHEN regexp_matches(trim(session_id), '^[0-9]+$') THEN TRY_CAST(trim(session_id) AS DECIMAL(38, 0)) END AS k
      FROM web_orders)
SELECT p.settlement_id, w.session_id, w.order_ref FROM p LEFT JOIN w ON p.k = w.k
