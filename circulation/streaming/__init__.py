"""Streaming jobs that incrementally update their output tables.

Each call to a `run_*` function is one cycle: it processes all new input since the last call with
the same `out`, updates the tables and stops. Run it on a schedule, or in a loop from the CLI.
"""
