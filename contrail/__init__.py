"""contrail: flight-delay analytics and delay prediction on Spark DataFrames.

The package turns raw on-time flight records into delay reports, model
features and classifier comparisons.  Every step is a DataFrame
transformation, so Catalyst plans it and the work spreads over the cluster:

* ``contrail.sources``   - reading the flight tables and raw on-time CSV lines
* ``contrail.functions`` - column expressions (delay labels, calendar,
  weather bands, departure time)
* ``contrail.operators`` - reusable DataFrame operators (delay statistics,
  airport caps, sampling, encoding, metrics, record maintenance, sketches)
* ``contrail.plans``     - whole jobs: feature tables, reports and model grids
* ``contrail.streaming`` - Structured Streaming versions of the ingest and
  maintenance jobs
"""

__version__ = "0.1.0"
