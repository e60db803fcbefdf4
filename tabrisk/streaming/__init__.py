"""Structured Streaming jobs.

Each job has two entry points: one builds a writer from a stream and can be started with any trigger; the other
processes all available data and returns the result. The results and the checkpoint share one output directory;
rerunning a job with the same directory resumes from the checkpoint.
"""
