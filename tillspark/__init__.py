"""tillspark: retail analytics for a multi-branch point-of-sale shop, built on Spark.

Every operator is a plain function from DataFrames to DataFrames. Jobs in
:mod:`tillspark.plans.jobs` load the shop's tables from a folder and run one
report, export or batch change each.
"""

__version__ = "0.1.0"
