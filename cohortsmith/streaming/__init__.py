"""Streaming jobs that update tables incrementally as source files arrive.

Registry records arrive weeks or months late and must never be dropped, so there are no
watermarks: Spark's state store keeps one row per key indefinitely and emits only the rows changed
by each micro-batch. Checkpoints are stored in the job's output folder. Restarting a job with the
same ``out_dir`` processes the files that have arrived since, without losing or duplicating rows.
"""
