"""Batch jobs. Each job takes ``(spark, root, **params)``, reads the tables it needs from the
dataset folder ``root`` and returns a DataFrame; nothing is collected to the driver."""
