"""quarry: analytics operators and jobs on Spark DataFrames.

The package is organised by what the code does:

* ``quarry.functions``  column expressions (dates, units, vectors, special functions)
* ``quarry.operators``  DataFrame -> DataFrame building blocks (relational, statistics,
  cleaning, features, linear algebra, graphs, models, text)
* ``quarry.sources``    readers and writers (delimited text, typed tables, manifests, models)
* ``quarry.streaming``  Structured Streaming jobs over line feeds
* ``quarry.plans``      end-to-end jobs over a folder of Parquet tables

Every operator returns a lazy DataFrame; nothing is collected to the driver except
bounded results such as fitted parameters or per-group statistics.
"""

from quarry.session import build_session, checkpoint_root, read_table

__all__ = ["build_session", "checkpoint_root", "read_table"]
