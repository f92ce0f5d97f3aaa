"""Batch jobs over landed logs: one module per family of results.

Each module has DataFrame-to-DataFrame plans (``records -> result``) and job
functions taking ``(spark, tables_dir)`` that read the landed logs from
``tables_dir`` and return the result DataFrame.  Jobs that publish tables
write them under a fresh folder of ``spark.checkpoint.dir`` and return the
written table read back.
"""
