"""Structured Streaming versions of the star-schema jobs.

Each job reads a raw table as a file stream, keeps its state in Spark's state
store (checkpointed under the job folder) and upserts each micro-batch's
changes into a versioned result table.  Run with ``availableNow`` they process
everything present and stop; rerun with the same checkpoint they continue
where they stopped without counting anything twice.
"""
