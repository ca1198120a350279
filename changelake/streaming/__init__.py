"""Structured Streaming jobs: landing, dedup, windowed counts and state upkeep.

Every job is a ``readStream`` plan with a checkpoint; sinks that touch more
than one table or merge state write through ``foreachBatch`` into folders
named by batch id; a replayed batch finds its output committed and adds
nothing, and no job ever overwrites or deletes files.
"""
