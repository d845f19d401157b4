"""Structured Streaming jobs that incrementally update result tables as files arrive.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark. Each call processes
all available files and returns the result table; calling it again with the same ``output_dir``
resumes from its checkpoint.
"""
