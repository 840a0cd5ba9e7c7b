"""clickmart: an e-commerce clickstream warehouse on Spark.

Raw visitor events, item property change logs and a category tree are
deduplicated into staged tables, folded into a small star schema
(calendar and item dimensions, daily event and item facts) and served
as dashboard panels and audits. Every step is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
