"""Streaming jobs that incrementally update tables as log files arrive.

Logins can arrive weeks late and must not be dropped, so no job uses a watermark. State that grows
only with the number of accounts is kept in Spark's state store. State that would grow with the
login log is kept in a journal on shared storage, from which each batch reads only the days it needs.
"""
