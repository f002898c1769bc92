"""Named reports: functions of ``(spark, data_dir)`` that read the tables and run operators."""
