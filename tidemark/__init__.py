"""tidemark: Spark-native operators and a bronze/silver/gold retail pipeline.

Dirty, replayed, semi-structured landing feeds become a tested star schema:
typed and audit-stamped landing, change-feed deduplication, conforming and
repair, JSON flattening, quality gates with a quarantine, type 2 history,
point-in-time joins, incremental upserts and data-quality checks.
"""

__version__ = "0.1.0"
