"""Sinks: publishing results so that readers only ever see complete output.

Nothing here overwrites published data. Each write goes to a fresh folder
named by its batch; a small marker table records a batch only after all of
its files exist, and readers go through the markers. Replaying a batch id
finds its marker and writes nothing, which makes the writes idempotent.
"""
