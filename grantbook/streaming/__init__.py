"""Streaming jobs that incrementally update tables as request, grant or audit log files arrive.

Each job takes the session, the catalog's ``folder``, an ``output`` directory and optionally
``every``, a trigger interval such as ``"1 minute"``. Without an interval, a job processes all
available input, stops and returns its table; the next call with the same ``output`` resumes from
the checkpoint.

Input files arrive in ``NAME.parquet`` under ``source``, which defaults to ``folder``. A snapshot
has no such input path, so ``source`` is required when ``folder`` is a snapshot.

No watermarks are used, because late data must never be dropped.
"""
