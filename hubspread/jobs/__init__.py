"""Batch jobs that write output tables.

Each job writes named tables to `output_dir`, then reads its result back and returns it or a summary of it.
`output_dir` defaults to a new directory under `spark.checkpoint.dir`. Jobs are idempotent: rerunning one on the
same directory, after a successful or interrupted run, neither duplicates rows nor deletes files.
"""
