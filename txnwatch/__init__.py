"""txnwatch: payment-risk analytics on Spark.

Scores JSON payment messages against an account dimension, stores the
verdicts, prepares and rebalances training tables, trains and evaluates a
random-forest classifier with Spark ML, and answers the monitoring questions
(recent fraud counts and rates, per-minute trends, counts by country, latest
flagged payments) in batch and as Structured Streaming jobs.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function so the same code serves batch tables and streaming micro-batches.
"""

__version__ = "0.1.0"
