"""Jobs built from the operators.

Each public job function here takes ``(spark, base_dir)``, where ``base_dir`` is a
folder holding one ``<table>.parquet`` per table, and returns a DataFrame. The
DataFrame-level building blocks they use live in ``segmenta.operators``.
"""
