-- Archived payout amounts in major units: truncated, rounded half away from zero, exact.
SELECT settlement_id, amount_minor,
       CAST(trunc(amount_minor / 100) AS BIGINT) AS units,
       CAST(round(CAST(amount_minor AS DECIMAL(20, 0)) / 100) AS BIGINT) AS rounded,
       CAST(CAST(amount_minor AS DECIMAL(20, 0)) / 100 AS DECIMAL(15, 2)) AS exact
FROM payout_history
