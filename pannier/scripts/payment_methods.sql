-- How often each means of payment is tried and fails, month by month, and what it brings in.
-- Reads: payments. Leaves: payment_methods.

CREATE OR REPLACE TEMPORARY VIEW attempts AS
SELECT DISTINCT payment_id, trunc(CAST(paid_at AS DATE), 'month') AS month_start,
       nullif(lower(trim(pay_method)), '') AS pay_method, status, amount
FROM payments;

DROP TABLE IF EXISTS payment_methods;
CREATE TABLE payment_methods USING parquet AS
SELECT month_start,
       pay_method,
       count(*) AS attempts,
       count_if(status = 'failed') AS failures,
       coalesce(sum(amount) FILTER (WHERE status = 'ok'), 0) AS settled
FROM attempts
GROUP BY month_start, pay_method;

SELECT *, failures / attempts AS failure_rate FROM payment_methods;
