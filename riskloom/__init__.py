"""riskloom: complaint and risk analytics as composable PySpark DataFrame jobs.

Raw consumer-complaint records go in; a star schema, risk scorecards, a monthly
trend, an explainable company risk score, narrative text features and
data-quality reports come out.  Every job is a function from DataFrames to a
DataFrame, so Catalyst plans the whole pipeline and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
