"""Runnable jobs. Each job takes ``(spark, data_dir, ...)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; jobs that publish tables return what they wrote."""
