-- A daily ledger of settled payments; charges and refunds are separate entries.
-- Reads: payments. Leaves: payment_ledger. This file keeps its CRLF line ends; they make no difference.

CREATE OR REPLACE TEMPORARY VIEW settled_payments AS
SELECT DISTINCT payment_id, CAST(paid_at AS DATE) AS pay_date, amount
FROM payments
WHERE status = 'ok';

DROP TABLE IF EXISTS payment_ledger;
CREATE TABLE payment_ledger USING parquet AS
SELECT pay_date, 'charge;in' AS entry, count(*) AS payments, sum(amount) AS total
FROM settled_payments
WHERE amount >= 0
GROUP BY pay_date;

SELECT * FROM payment_ledger;

INSERT INTO payment_ledger
SELECT pay_date, 'refund;out', count(*), sum(amount)
FROM settled_payments
WHERE amount < 0
GROUP BY pay_date;

SELECT * FROM payment_ledger;
