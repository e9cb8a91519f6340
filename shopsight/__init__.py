"""shopsight: customer analytics for retail data, built on Spark DataFrames.

Two inputs drive everything:

* an invoice-line log (one row per purchased line, possibly from several
  extracts with different header spellings), and
* a customer snapshot (one row per customer with a 0/1 churn label).

The package cleans and profiles both, computes recency-frequency-monetary
metrics, revenue trends and basket affinities, segments customers, trains
and evaluates churn classifiers, picks retention actions, forecasts
revenue series and recommends product categories.  Every operator is a
function from DataFrames to a DataFrame so that Catalyst plans the whole
chain; only bounded summaries (statistics, centroids, model parameters)
ever reach the Spark driver.

Layout:

* ``sources``    reading raw extracts and lookups, writing result tables
* ``functions``  small column-expression helpers (rounding, hashing, text)
* ``operators``  the analytics operators, grouped by subject
* ``plans``      end-to-end jobs that chain operators over input tables
* ``streaming``  incremental and Structured Streaming variants of the jobs
"""

__version__ = "0.2.0"
