"""Entity counting over crawled feed listings, built on Spark DataFrames.

The library turns a log of fetched feed responses, uploaded subscription lists and
word-list files into posts, entity mentions, rankings, statistics and a table of
rejected inputs. Every step is a function from DataFrames to a DataFrame, so the
steps compose with ``DataFrame.transform`` and run unchanged from a laptop to a
cluster.

Subpackages:

* ``feedlens.functions`` - column expressions (trim, UTF-16 length, tokens, JSON fields).
* ``feedlens.sources`` - readers for the input tables, subscription lists, word lists
  and the URL fetcher.
* ``feedlens.operators`` - posts, entity matching, counting, ranking, statistics,
  issues, graph, approximate and learned operators.
* ``feedlens.plans`` - composed jobs and one entry function per named query.
* ``feedlens.streaming`` - the incremental versions of the ingest and counting jobs.
"""
