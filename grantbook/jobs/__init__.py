"""Batch jobs that read an input folder and write their results.

Each job takes a SparkSession, the ``folder`` of an export or snapshot, and an ``output`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``. Jobs that apply requests read the
journal from ``requests``, falling back to ``folder``. Jobs never modify their input and are safe to
rerun after an interruption.
"""
