"""runledger: layered sales refinement and pipeline health tracking on Spark.

Raw sales batches are refined into deduplicated, validated rows and daily totals;
every run, quality check and repair action is logged; failed checks become
recorded repair actions; health gauges and their history are derived from the logs.
Every operator is a DataFrame-to-DataFrame function that handles one run or many.
"""

__all__ = ["session"]
