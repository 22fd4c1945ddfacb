"""Structured Streaming jobs that incrementally update tables as exports arrive.

Each ``build_*`` function takes streams of raw rows, the static listing and a folder for its tables
and checkpoints. It returns one writer, or two where the second reads the output of the first; set
a trigger and start them. When restarted on the same folder, they resume from their checkpoints with
no data loss or duplicates.

Old exports can arrive arbitrarily late and must still be processed, so there are no watermarks. Per-key
state lives in Spark's state store, so a batch's cost depends on the keys it updates rather than the full
history. Only order lines are too large for the state store; they are logged to a table by source file.

Each ``stream_*`` function runs one of these jobs over all available files in an archive and returns the
output table. Rerunning with the same ``output`` processes only the files added since the previous run.
"""
