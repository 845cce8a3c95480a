"""Structured Streaming variants of the batch jobs.

Raw batches land as files; a file-stream source picks them up in landing
order. Every query keeps its progress (and any aggregation state) in a
checkpoint folder, and every sink write is keyed by the micro-batch id, so a
query stopped at any point and started again with the same checkpoint resumes
where it left off: no input is lost and none is applied twice.
"""
