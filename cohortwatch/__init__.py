"""Student retention reports and dropout early alerts on Apache Spark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``models`` fits and
applies risk models, and ``sources`` reads and writes files. ``plans`` and ``streaming`` combine
them into the batch and streaming jobs that a data team schedules.
"""
