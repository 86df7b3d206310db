"""Structured Streaming jobs that incrementally update tables as reports, record lines and archives arrive.

Each `start_` function stores its checkpoint and tables in one folder. Restarting on that folder resumes from the
checkpoint without losing or double-counting rows. State lives in the tables themselves and there is no watermark, so
files may arrive out of order and arbitrarily late.
"""
