"""The batch jobs. Each takes a session and an input folder, and returns its result as a DataFrame.

Jobs that store tables also take a `target` warehouse; without one they write to a new folder in the
shared work folder. `sql/` states in plain SQL what the jobs return, for the tests to compare with.
"""
