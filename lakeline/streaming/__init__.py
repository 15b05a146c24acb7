"""Streaming jobs. Each can be stopped at any point and resumed without losing or duplicating rows.

``start`` returns the running query. By default it processes the available data and then stops,
which suits a job triggered by file arrival. With a trigger interval in ``every``, such as
``"1 minute"``, it keeps running. Each job's checkpoint is stored in its table's folder, so the two
stay in sync.
"""
