"""tickledger: factory-game telemetry on Spark.

History logs and tech-tree dumps are parsed into one long fact table keyed by
game and load; every report over that table is a lazy DataFrame built from
Spark's own expressions, so one job serves many games at once.
"""

__all__ = ["schema"]
