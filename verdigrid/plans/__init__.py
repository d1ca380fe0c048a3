"""Batch jobs: each reads its input from paths, runs operators, writes its outputs and returns a DataFrame.

``source`` is either a folder of ``<table>.parquet`` tables or the path of the job's main input. Jobs
that write take an ``output`` folder; without one they write to a scratch folder that is deleted when
the Spark application ends.
"""
