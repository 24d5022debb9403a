"""Jobs: each function takes ``(spark, data_dir)`` — a folder of corpus tables — and returns a DataFrame.

Parameters after the first two have defaults; jobs that write tables put them
under the session's shared folder (see :mod:`nblens.sources.store`).
"""
