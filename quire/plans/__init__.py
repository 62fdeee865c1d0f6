"""Runnable jobs and the named analyses built from the operators.

Each analysis is a function ``(spark, tables_dir, ...) -> DataFrame`` that reads
the application's tables from ``tables_dir`` and returns a lazy DataFrame (jobs
that must store data run their writes first and return what they stored).
"""
