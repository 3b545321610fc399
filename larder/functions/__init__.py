"""Column expressions: JSON, time, money and payout tiers. All are built-in Spark functions."""
