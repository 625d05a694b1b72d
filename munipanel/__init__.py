"""munipanel: municipal education panels on Apache Spark.

The library turns raw exam, fixed-internet, welfare-registry and school-indicator
exports into a typed bronze/silver/gold lakehouse, builds a municipality-by-year
panel, answers statistical questions over it and trains MLlib models. Every step
is a DataFrame-to-DataFrame function so Catalyst sees the whole plan; the
`jobs` package wires those steps to source folders.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml", "jobs"]
