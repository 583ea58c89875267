"""Named jobs and reports, each a function of ``(spark, source_dir)``.

``source_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
tables put them under :func:`airlake.session.job_dir`.
"""
