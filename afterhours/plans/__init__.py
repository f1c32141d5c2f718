"""The analyses: one function per result table.

Each public query function takes ``(spark, data_dir, **parameters)`` and
returns a DataFrame; the DataFrame-level building blocks next to them take and
return DataFrames so they can be reused on other inputs.
"""
