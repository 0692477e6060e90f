"""auditlake: auditable risk modelling on tabular data, built on Spark.

Raw screening records go through bronze, silver and gold layers; the
library profiles and cleans them, derives model features, trains and
compares binary classifiers, measures error rates across audit groups,
explains linear-model predictions feature by feature and scores new
requests from a table or a stream.  Every operator takes and returns
DataFrames so the work stays distributed from end to end.

For education and research only: not for real bail, sentencing or
similar decisions about people.
"""

__version__ = "0.1.0"
