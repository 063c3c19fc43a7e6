"""Structured Streaming jobs: landing wire messages, counting references over
watermarked sliding windows, rescoring TF-IDF rankings of windows that gain rows,
and enriching the comment feed against history tables.

Every query has its own checkpoint. Sinks that maintain a result write each
micro-batch to its own folder named by batch id, so a batch replayed after a
failure replaces its own output instead of adding to it; readers take the latest
batch's value per key.
"""
