"""Incremental jobs that ingest files arriving in an ``inbox`` directory.

Each run processes the files added since the previous run on the same warehouse and then returns,
so it can be scheduled. Late data is never dropped, which rules out watermarks; state is
therefore kept in warehouse tables rather than executor memory, where it would grow without bound.
"""
