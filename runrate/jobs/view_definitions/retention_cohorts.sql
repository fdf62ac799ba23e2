-- Revenue counts once per row of its customer, in the cohort of each of those rows.
WITH members AS (
    SELECT
        customer_id,
        trunc(signup_date, 'month') AS cohort_month,
        DECIMAL(count(*)) * sum(count(*)) OVER (PARTITION BY customer_id) AS weight
    FROM {customers}
    GROUP BY 1, 2
),

cohort_steps AS (
    SELECT
        cohort_month,
        greatest(BIGINT(months_between(month_start, cohort_month)), 0) AS age,
        sum(live) AS live,
        sum(priced) AS priced,
        sum(mrr * weight) AS mrr
    FROM {schema}.account_steps
    JOIN members USING (customer_id)
    WHERE cohort_month IS NOT NULL
    GROUP BY 1, 2
),

runs AS (
    SELECT
        cohort_month,
        age,
        lead(age) OVER ages - 1 AS last_age,
        sum(live) OVER ages AS live_rows,
        IF(sum(priced) OVER ages > 0, DOUBLE(sum(mrr) OVER ages), NULL) AS cohort_mrr
    FROM cohort_steps
    WINDOW ages AS (PARTITION BY cohort_month ORDER BY age)
),

active_runs AS (
    SELECT *, max(IF(age = 0, cohort_mrr, NULL)) OVER (PARTITION BY cohort_month) AS beg_cohort_mrr
    FROM runs
    WHERE live_rows > 0
)

SELECT
    cohort_month,
    explode(sequence(age, last_age)) AS months_since_signup,
    cohort_mrr,
    beg_cohort_mrr,
    try_divide(cohort_mrr, beg_cohort_mrr) AS retention_rate
FROM active_runs
ORDER BY cohort_month, months_since_signup
