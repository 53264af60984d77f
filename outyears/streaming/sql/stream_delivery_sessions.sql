WITH gaps AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY agency_code ORDER BY received_at
    ) > 30 * 60 * 1e6 AS opens
    FROM ledger_lines
), sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agency_code ORDER BY received_at) AS session
    FROM gaps
)
SELECT agency_code, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS line_count, count(*) FILTER (budget_type = 'outlays') AS outlay_lines,
    count(*) FILTER (epoch_us(received_at) >= epoch_us(make_date(base_year, 1, 1))) AS late_lines
FROM sessions
GROUP BY agency_code, session
