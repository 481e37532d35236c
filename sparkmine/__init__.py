"""sparkmine: transaction, text and ratings analytics as composable Spark DataFrame functions.

Every public function takes and returns DataFrames (or starts a streaming query) so jobs
compose with ``df.transform`` and leave planning to Catalyst. The subpackages are:

- ``sources``    readers and validators for raw transaction lines and JSON review lines
- ``functions``  column expressions: key hashing, tokenisers, Student-t tails
- ``operators``  relational, statistical, text, matrix and recommender operators
- ``plans``      end-to-end jobs over a folder of Parquet tables, one function per job
- ``streaming``  restartable Structured Streaming versions of the ingest and statistics jobs
"""

__version__ = "0.1.0"
