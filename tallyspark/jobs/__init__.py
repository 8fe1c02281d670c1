"""Ready-to-run jobs.  Each function takes ``(spark, data_dir)``, reads the raw
tables of ``data_dir`` and returns the result DataFrame; jobs that maintain
tables also write them (replacing earlier copies) before returning.
"""
