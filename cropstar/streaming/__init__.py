"""Structured Streaming jobs that incrementally update tables as downloads arrive.

Downloads can arrive weeks late and must still be processed, so no job uses a watermark. Results depend only on
the set of records, not on arrival order or batch boundaries, and every job resumes from its folder on restart.
"""
