"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job stores its tables and checkpoint in one output folder. Restarting with the same folder resumes the job
without data loss or duplicates. No watermark is used, because late-arriving filings must always be processed.
"""
