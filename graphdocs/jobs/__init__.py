"""Built-in jobs for the company graph. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The jobs apply the library to one dataset (see ``dataset``) and serve as
examples for other datasets.
"""
