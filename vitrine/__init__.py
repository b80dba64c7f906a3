"""vitrine: a layered e-commerce warehouse built from Spark DataFrame jobs.

Raw marketplace exports are loaded into typed raw tables (``plans.bronze``),
cleaned, recoded and deduplicated into a constrained clean layer
(``plans.silver``), published as a star schema of sales and payment facts
with customer, seller, product and location dimensions (``plans.gold``), and
profiled by reusable data-quality operators (``operators.quality``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
