"""Streaming jobs that update their results incrementally as export files arrive.

Each call processes all files added since the last call with the same `output_dir` and then returns,
so it can be run from a scheduler. After a failure, the next call resumes where it left off. Late
data is never dropped, so there are no watermarks.
"""
