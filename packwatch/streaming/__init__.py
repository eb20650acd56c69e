"""Structured Streaming jobs over continuously arriving telemetry.

Frames reach a stream in any number of micro-batches; once all have arrived, its
result is that of the batch query.

* :mod:`packwatch.streaming.settled` keeps open days in Spark's streaming state
  and gives each day's result once; frames may be late by a stated number of days;
* :mod:`packwatch.streaming.dedup` merges the stale groups of each micro-batch
  into their days, however late they are;
* :mod:`packwatch.streaming.days` lands micro-batches by day and runs the batch
  operators on a day once it has closed, and again if more of it arrives.

Every stream keeps a checkpoint under the cluster's checkpoint folder and
writes each micro-batch by batch id, so a restarted stream neither loses nor
repeats output.
"""
