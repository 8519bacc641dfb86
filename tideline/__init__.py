"""tideline: ingestion and stream analytics on Spark DataFrames.

Replays change-data-capture logs into keyed tables, archives topic records,
counts words in batch, running and windowed form, profiles sensor readings
and moves data between files, workbooks, SQL tables, key-value hashes and
document indexes.  Every job is a DataFrame plan; streams use Structured
Streaming with checkpoints.
"""

__version__ = "0.1.0"
