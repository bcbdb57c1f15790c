"""Baseball payroll and performance analytics on Spark.

The package turns four raw feeds (roster, team list, contract salaries and
per-game stat lines) into staging views, intermediate analyses, mart tables,
season metrics, saved reports and data-quality checks.  Every step is a
DataFrame function built from Spark's own expressions, so Catalyst plans and
distributes the work.

Layout:

* ``bullpen.sources``   - typed reads of the raw feeds, CSV loads, view/table sinks
* ``bullpen.functions`` - Column helpers: rounding, means, derived stats
* ``bullpen.operators`` - filters, joins, aggregates, sorts, metric and check operators
* ``bullpen.plans``     - the models, metric definitions, reports, checks and builds
* ``bullpen.streaming`` - file-stream staging and running season totals
* ``bullpen.queries``   - ready-to-run jobs of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
