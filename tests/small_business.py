"""A synthetic business dataset small enough to calculate expected results by hand."""

from datetime import date

from runrate import Assumptions

ASSUMPTIONS = Assumptions(as_of=date(2024, 6, 15))

JAN, FEB, MAR, APR, MAY, JUN = (f"2024-{month:02d}-01" for month in range(1, 7))

CUSTOMERS = [
    (1, "2024-01-10", "SMB", "paid", 600),
    (2, "2024-01-20", "ENT", "organic", 1200),
    (3, "2024-02-05", "SMB", "organic", 300),
    (4, "2024-02-12", "MID", "paid", 900),
    (5, "2024-05-03", None, "referral", 500),
]

# No subscription is active on the last day of April.
SUBSCRIPTIONS = [
    (101, 1, "basic", "2024-01-10", "2024-03-31", 100),  # ends on a month end
    (
        102,
        2,
        "pro",
        "2024-01-31",
        "2024-02-28",
        400,
    ),  # starts on a month end, ends before leap day
    (103, 2, "basic", "2024-02-29", "2024-04-10", 250),
    (104, 1, "addon", "2024-02-15", "2024-03-15", 50),  # overlaps 101
    (
        105,
        3,
        "basic",
        "2024-03-01",
        "2024-04-20",
        100,
    ),  # its cohort has no first-month MRR
    (106, 4, "basic", "2024-02-12", "2024-02-20", 80),  # not active on any month end
    (107, 5, "pro", "2024-05-03", None, 400),
    (108, 1, "basic", "2024-05-20", None, 120),
    (
        109,
        99,
        "basic",
        "2024-06-25",
        None,
        60,
    ),  # unknown customer, starts after the as-of date
]

EVENTS = [
    (1, 1, "2024-01-10", "new", 100),
    (2, 2, "2024-01-31", "new", 400),
    (3, 4, "2024-02-12", "new", 80),
    (4, 1, "2024-02-15", "upgrade", 50),
    (5, 4, "2024-02-21", "churn", -80),
    (6, 2, "2024-02-29", "downgrade", -150),
    (7, 3, "2024-03-01", "new", 100),
    (8, 1, "2024-03-16", "downgrade", -50),
    (9, 1, "2024-04-01", "churn", -100),
    (10, 2, "2024-04-11", "churn", -250),
    (11, 3, "2024-04-21", "churn", -100),
    (12, 5, "2024-05-03", "new", 400),
    (13, 1, "2024-05-20", "reactivation", 120),
    (14, 99, "2024-06-25", "new", 60),
    # The rest do not affect totals: wrong sign, wrong case, null amount, outside the calendar range.
    (15, 1, "2024-03-05", "churn", 30),
    (16, 1, "2024-03-06", "New", 40),
    (17, 1, "2024-03-07", "upgrade", None),
    (18, 1, "2023-12-31", "new", 999),
    (19, 5, "2024-07-01", "churn", -400),
]

TABLES = {"customers": CUSTOMERS, "subscriptions": SUBSCRIPTIONS, "mrr_events": EVENTS}
