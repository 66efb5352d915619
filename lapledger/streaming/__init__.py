"""Streaming jobs that incrementally update tables as results, standings and pit stops arrive.

Each call processes all available files and returns the output table. Calling a job again
with the same ``out_dir`` resumes from its checkpoint.
"""
