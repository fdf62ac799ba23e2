"""Synthetic raw tables with a high rate of edge cases and data quality issues.

They contain nulls in every nullable column, duplicate rows, duplicate ids, dates clustered
around month ends, tied and negative prices, and a hot key that covers a third of each table.
"""

import random
from datetime import date, datetime, time, timedelta

HOT_CUSTOMER = 1
HOT_SUBSCRIPTION = 1000

SEGMENTS = ["SMB", "SMB", "SMB", "Enterprise", "smb", "SMB ", "", "Éducation", "公共"]
CHANNELS = ["organic", "organic", "paid", "Paid", ""]
PLANS = ["team", "team", "starter", "Team", "addon", ""]
PRICES = [0, 10, 10, 25.5, 49.99, 100, 100, 250.01, -10, -120]
EVENT_TYPES = [
    "new",
    "upgrade",
    "reactivation",
    "downgrade",
    "churn",
    "churn",
    "Churn",
    "new ",
    "",
]
DAYS_FROM_MONTH_START = [-2, -1, -1, 0, 0, 1, 14, 15]
OUTLIER_DATES = [date(1969, 12, 30), date(2052, 1, 9)]

# A trial period well before the other data: one month with a null customer id, one with a null
# price, one with a zero price, and then a gap with no subscriptions.
TRIAL = [
    (1, None, "team", "2022-01-05", "2022-01-31", 30),
    (2, 2, "team", "2022-02-01", "2022-03-30", None),
    (3, 2, "starter", "2022-03-31", "2022-04-29", 0),
    (4, 3, "team", "2022-04-30", "2022-05-31", 15),
]


def generate_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate customer, subscription, MRR event, subscription change and advertising rows."""
    rng = random.Random(seed)

    def with_nulls(*values: object) -> tuple:
        return tuple(None if rng.random() < 0.06 else value for value in values)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def sample_date() -> date:
        year, month = divmod(rng.randrange(35) + 9, 12)
        return date(2022 + year, month + 1, 1) + timedelta(
            rng.choice(DAYS_FROM_MONTH_START)
        )

    def sample_customer_id() -> int:
        return HOT_CUSTOMER if rng.random() < 1 / 3 else rng.randrange(2, 70)

    def sample_end_date(start: date) -> date | None:
        candidates = [day for day in (sample_date() for _ in range(8)) if day >= start]
        edge_cases = [None, None, start, start - timedelta(3), date(2099, 12, 31)]
        return (
            min(candidates)
            if candidates and rng.random() < 0.75
            else rng.choice(edge_cases)
        )

    def sample_terms(start: date, end: date | None) -> tuple:
        return rng.choice(PLANS), start, end, rng.choice(PRICES)

    customers = [
        with_nulls(
            record_id,
            sample_date(),
            rng.choice(SEGMENTS),
            rng.choice(CHANNELS),
            rng.choice(PRICES),
        )
        for record_id in [*range(1, 60), *range(1, 20, 3), *range(80, 85)]
    ]

    subscriptions = []
    while len(subscriptions) < 400:
        customer_id, start = sample_customer_id(), sample_date()
        for _ in range(rng.randrange(1, 5)):
            end = sample_end_date(start)
            record_id = HOT_SUBSCRIPTION + len(subscriptions) - (rng.random() < 0.04)
            subscriptions.append(
                with_nulls(record_id, customer_id, *sample_terms(start, end))
            )
            if end is None or end.year > 2025:
                break
            start = end + timedelta(1)

    events = []
    for _ in range(600):
        effective_date = (
            sample_date() if rng.random() < 0.97 else rng.choice(OUTLIER_DATES)
        )
        posted_at = datetime.combine(
            effective_date + timedelta(rng.choice([0, 0, 5, 6, 7, 40])), time()
        )
        amount = (
            rng.choice(PRICES) * rng.choice([1, -1]) if rng.random() < 0.95 else 9000
        )
        record_id = 1 if rng.random() < 1 / 3 else rng.randrange(2, 500)
        note = rng.choice(["", 'said "no"\nthen left', "確認" * 9000, None, None, None])
        events.append(
            with_nulls(
                record_id,
                sample_customer_id(),
                effective_date,
                rng.choice(EVENT_TYPES),
                amount,
                posted_at,
                note,
            )
        )

    changes, latest_values = [], {}
    for change_id in range(1, 200):
        record_id = HOT_SUBSCRIPTION + (
            0 if rng.random() < 1 / 3 else rng.randrange(340, 420)
        )
        changed_at = datetime(2025, 6, 16) + timedelta(hours=change_id // 3)
        op = rng.choice(["update", "update", "update", "insert", "delete", "Delete"])
        if record_id not in latest_values or rng.random() < 0.6:
            start = sample_date()
            latest_values[record_id] = with_nulls(
                sample_customer_id(), *sample_terms(start, sample_end_date(start))
            )
        values = () if op == "delete" else latest_values[record_id]
        changes.append((change_id, changed_at, op, record_id, *values))

    def sample_spend_row() -> tuple:
        date_and_amount = with_nulls(sample_date(), rng.choice(PRICES))
        return (
            rng.choice([1, 1, 2, 3, 4, 5]),
            *date_and_amount,
            datetime(2025, 7, rng.choice([1, 2])),
        )

    return {
        "customers": with_duplicates(customers),
        "subscriptions": TRIAL + with_duplicates(subscriptions),
        "mrr_events": with_duplicates(events),
        "subscription_changes": with_duplicates(changes),
        "ad_campaigns": [
            (1, "paid"),
            (2, "Paid"),
            (3, None),
            (4, "podcast"),
            (9, "unused"),
        ],
        "ad_spend": with_duplicates([sample_spend_row() for _ in range(500)]),
    }
