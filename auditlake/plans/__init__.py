"""Jobs: each reads the input tables under a folder and returns its result DataFrame.

A job function takes ``(spark, data_dir, **parameters)``.  Jobs that write
layers, quarantines, models or runs do so under a fresh folder of the
shared root (see ``auditlake.storage``).
"""
