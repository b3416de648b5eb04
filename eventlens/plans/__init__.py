"""Domain jobs: each module turns raw tables of one kind into typed tables and reports.

Functions named after a report take DataFrames; functions ending in ``_job``
take a session and the folder holding the input tables and return the result
DataFrame without running it. Modules also carry, as ``*_SQL`` constants, a
plain SQL statement of what each job returns over the same tables, which the
tests run in an embedded SQL engine to check the Spark plans independently.
"""
