"""Reusable ``DataFrame -> DataFrame`` operators, independent of any specific analysis.

Conventions:

* ``by`` lists the grouping columns, so one job can process many segments at once. Rows with a null
  grouping key belong to no segment.
* Missing numeric values are null. NaN is treated as missing, and division by zero returns null.
* Ties are broken by an explicit key, so results never depend on row order or partitioning.
* No operator sends all rows of a group to a single task.
"""
