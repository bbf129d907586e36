-- Appends a daily summary of any table with a time and an amount. Repeated rows count once.
-- Takes: label, source_table, time_column, amount_column, threshold. Leaves: daily_amounts.

CREATE TABLE IF NOT EXISTS daily_amounts (
    label STRING, on_date DATE, row_count BIGINT, rows_above BIGINT, total DECIMAL(18, 2)
) USING parquet;

INSERT INTO daily_amounts
SELECT :label, on_date, count(*), count_if(amount > :threshold), coalesce(sum(amount), 0)
FROM (
    SELECT CAST(IDENTIFIER(:time_column) AS DATE) AS on_date, IDENTIFIER(:amount_column) AS amount
    FROM (SELECT DISTINCT * FROM IDENTIFIER(:source_table))
)
GROUP BY on_date;
