"""cutwatch: order-shortfall (cut) reporting on Spark.

Computes each branch's cut value as a share of billed revenue against a
target, summarises and ranks the products cut, lists every cut line with its
sales context, decides which daily and month-close reports are due, and keeps
those figures current from streams. Operators are plain DataFrame functions;
``cutwatch.plans`` composes them into the report's datasets and jobs.
"""
