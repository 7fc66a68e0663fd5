"""barlake: a Spark library for a lake of daily market bars.

Bronze JSON snapshots, cleaned silver bars, quality checks, gold returns,
averages and summaries, and the dashboard reads built on them. See the
subpackages ``functions``, ``sources``, ``operators``, ``plans`` and
``streaming``.
"""
