"""Data-quality checks. Each check returns its violations, so an empty result means it passed.

* ``rows`` and ``groups`` define row-level and aggregate rules; multiple rules share a single scan
* ``value_sets``, ``cross_table``, ``ordering``, ``timeliness``, ``distribution`` and ``layout`` provide
  functions that take DataFrames and return violations
* ``suite`` counts violations and derives each check's status from the count; ``config`` and ``declared``
  load suites from a file and from a table, respectively

Rules follow SQL three-valued logic: a rule is violated only when it evaluates to false, and null passes
unless the check specifies otherwise.
"""
