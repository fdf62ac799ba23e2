"""Statistical and ML models: churn risk, signup value, customer tiers and revenue forecasting."""
