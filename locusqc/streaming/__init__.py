"""The QC work over association lines as they are delivered (Structured Streaming).

Every streaming job keeps its progress (source offsets and operator state) in a
checkpoint folder, so a stopped job restarts where it left off. Its sink writes
one folder per micro-batch, replacing that folder if Spark replays the batch
after a failure, so each batch lands exactly once. The job's result is a batch
DataFrame over those folders.
"""
