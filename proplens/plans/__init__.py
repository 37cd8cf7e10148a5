"""End-to-end jobs over a data folder.

Every public function here takes ``(spark, base_dir)``, reads the tables it
needs from ``base_dir`` and returns a DataFrame, so each job can be run,
scheduled or tested on its own.
"""
