"""End-to-end jobs over the named input tables, composed from the operators.

Every job is a function ``(spark, source)`` that returns a DataFrame, where ``source`` is the
directory of input tables. Jobs that produce exports, reports or fitted models also take an ``output``
directory to write them to. Each module lists its jobs in ``JOBS``.
"""
