"""Streaming jobs that incrementally update a result table as files arrive in a raw table's folder.

Corrections can arrive years late and must still be processed, so no job uses a watermark to drop
late data.
"""
