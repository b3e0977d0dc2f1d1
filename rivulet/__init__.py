"""rivulet: Spark-native harmonizing, modelling and reporting of river chemistry and discharge.

Raw provider records (long chemistry rows, daily gauge rows) and small rule sheets go in; harmonized
masters, model inputs, weighted-regression estimates and report tables come out.  Every job is a
plain function ``(spark, folder) -> DataFrame`` over Parquet tables, built from DataFrame
operators so Catalyst plans, prunes and partitions the work.
"""

__all__ = ["session"]
