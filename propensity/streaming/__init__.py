"""Structured Streaming queries that apply the batch operators to incoming files.

Each query stores its checkpoint and tables under one folder. When restarted on the same folder, it
resumes from the checkpoint without losing or duplicating rows. By default a query processes all
available data and stops; given a trigger ``interval`` such as '1 minute', it keeps running.
No watermarks are used, because late-arriving rows must not be dropped.
"""
