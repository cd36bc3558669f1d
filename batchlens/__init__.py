"""batchlens: production-batch analytics on Spark.

Loads batch records, reduces the batch feed to current state, reports output
and defects by machine, shift and plant, profiles the table, trains and
evaluates random-forest defect models with MLlib, scores whole tables of
requests and batches, answers tables of plain-language questions, and keeps
all of it up to date from streams.
"""

__version__ = "0.1.0"
