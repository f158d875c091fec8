"""Jobs: each binds operators to the raw order tables, or runs a multi-step
table job (versioned writes, maintenance, the order lifecycle).

Job functions take ``(spark, base_dir)``, where ``base_dir`` is the folder
holding the raw ``<table>.parquet`` inputs, and return a DataFrame.
"""
