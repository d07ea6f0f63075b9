"""tillroll: a Spark warehouse for multi-channel retail data.

Raw JSON and CSV deliveries land in Bronze with lineage and checksums, are
cleaned into typed, deduplicated, reference-checked Silver tables with a
ledger of every rejected row, and are published as order, customer, product,
campaign and daily KPI marts behind quality gates, with analytic queries on top.
"""
