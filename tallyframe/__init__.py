"""tallyframe: batch analytics over activity logs, text corpora, keyed inputs and sort-benchmark records.

Every operator is a plain function from DataFrames to a DataFrame, planned by
Catalyst and run by Spark.  Subpackages:

* ``tallyframe.functions`` - column expressions (tokenizers, field splits, checksums);
* ``tallyframe.sources`` - readers and writers (text, key/value, SequenceFile,
  fixed-width records, JDBC, ordered part files);
* ``tallyframe.operators`` - the analytics (logs, joins, counts, rankings, sorts,
  record validation, job-history timelines);
* ``tallyframe.plans`` - runnable jobs that read a folder of input tables;
* ``tallyframe.streaming`` - incremental versions of the ingest and count jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Executor-side code (Python data sources, Arrow generators, pandas UDFs)
    # travels with each task, so executors need no installed copy of the package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
