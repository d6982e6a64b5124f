"""Column expressions: each function takes and returns a Spark ``Column``.

They compile to native Catalyst expressions, so they run inside whole-stage codegen
with no Python on the executors.
"""
