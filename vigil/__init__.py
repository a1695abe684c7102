"""vigil: a Spark-native data-quality and observability engine.

Rules, reconciliation specs, profile specs and distribution specs are data; every
check, score and report is a DataFrame-to-DataFrame function that Catalyst plans
and Spark executes, so the same code serves a laptop and a large cluster.
"""

__version__ = "0.1.0"
