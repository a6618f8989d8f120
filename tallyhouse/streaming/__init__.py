"""Structured Streaming loads of the warehouse.

Stateful per-line decisions run in ``foreachBatch`` against small state
tables; aggregates over the loaded facts use Spark's own streaming state
(checkpointed) and publish after each micro-batch.
"""
