"""Readers for the job's inputs: the fetch log, subscription lists, word lists, URLs."""
