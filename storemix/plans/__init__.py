"""Jobs: compositions of operators over a folder of source tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir``, and returns its result as a DataFrame.  Refresh jobs also
publish their tables (see :mod:`storemix.sources.sinks`).
"""
