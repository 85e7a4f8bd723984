"""DataFrame-to-DataFrame operators that chain with `DataFrame.transform`.

Transforms are lazy unless their docstring says they cut lineage: Catalyst
sees one plan from scan to report.
"""
