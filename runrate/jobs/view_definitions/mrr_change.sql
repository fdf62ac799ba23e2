-- The ledger is summed by month before it meets the calendar.
WITH entries AS (
    SELECT
        trunc(event_date, 'month') AS month_start,
        event_type,
        greatest(CAST(delta_mrr AS DECIMAL(18, 2)), 0) AS gain,
        greatest(-CAST(delta_mrr AS DECIMAL(18, 2)), 0) AS loss
    FROM {mrr_events}
),

movements AS (
    SELECT
        month_start,
        sum(gain) FILTER (WHERE event_type = 'new') AS won,
        sum(gain) FILTER (WHERE event_type IN ('upgrade', 'reactivation')) AS expanded,
        sum(loss) FILTER (WHERE event_type = 'downgrade') AS contracted,
        sum(loss) FILTER (WHERE event_type = 'churn') AS churned
    FROM entries
    GROUP BY month_start
)

SELECT
    month_start,
    DOUBLE(zeroifnull(won)) AS new_mrr,
    DOUBLE(zeroifnull(expanded)) AS expansion_mrr,
    DOUBLE(zeroifnull(contracted)) AS contraction_mrr,
    DOUBLE(zeroifnull(churned)) AS churn_mrr
FROM {schema}.date_spine
LEFT JOIN movements USING (month_start)
ORDER BY month_start
