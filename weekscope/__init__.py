"""weekscope: weekly e-commerce and marketing intelligence on Spark.

From a nested analytics event export it builds visits, orders and daily and weekly marts, then
compares KPIs week over week, detects anomaly signals, segments customers, ranks product movers,
assembles one weekly report record per week, and audits stored text-model briefs against the data.
Everything is a DataFrame operator (``weekscope.operators``) composed into jobs (``weekscope.plans``).
"""

__version__ = "0.1.0"
