"""``DataFrame -> DataFrame`` operators, one module per workload.

Operators do no I/O, so each serves a batch table and a streaming source
alike (where Structured Streaming allows the operation).
"""
