"""Structured Streaming jobs over sales rows arriving as workbooks land.

Each job reads the landing folder with the file source, so Spark's
checkpoint records which files every micro-batch read, and handles each
micro-batch in ``foreachBatch``. Header rows are re-read per micro-batch, so
a workbook whose headers landed after the job started is still validated.
Everything a micro-batch writes goes to folders named after its batch id and
is overwritten when the batch is replayed after a failure, so restarts never
double count. Readers use only batches recorded in the checkpoint's commit
log.
"""
