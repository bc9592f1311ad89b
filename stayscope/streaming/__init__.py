"""Structured Streaming jobs.

Each job reads one input table as a file stream and incrementally updates an output table. The
checkpoint is stored in the output directory, so restarting a job with the same directory resumes
it without losing or duplicating rows. No watermark is set, so late data is always processed,
regardless of the delay.
"""
