"""DataFrame -> DataFrame operators over the CI tables.

Every operator is lazy: it returns a plan for Catalyst to optimise, and takes
its parameters as arguments.  Selections that are ``IN (subquery)`` in SQL are
written as left-semi joins so that they never multiply rows.
"""
