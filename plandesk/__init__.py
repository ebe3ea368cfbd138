"""plandesk: demand-planning analytics as Spark DataFrame operators.

The library works on a planning warehouse of monthly financial plans, weekly
point-of-sale (POS) data and lagged forecast snapshots, together with the SKU,
account, version and hierarchy dimensions.  Every operator takes DataFrames and
keyword parameters and returns a lazy DataFrame, so callers compose them and
let Catalyst plan the whole query.

Subpackages:

* ``sources``   -- table schemas, the warehouse reader, CSV and Parquet I/O.
* ``functions`` -- column expressions: the 4-4-5 calendar, split weeks, rounding.
* ``operators`` -- planning operators: current rows, plan summaries, version
  reconciliation, forecast accuracy, exceptions, POS, new-product stocking and
  plan derivations.
* ``plans``     -- the standard reports, each a function of ``(spark, root)``
  that reads the warehouse under ``root`` and applies the standard parameters.
* ``streaming`` -- incremental versions of the POS and accuracy reports.
"""

__version__ = "0.1.0"
