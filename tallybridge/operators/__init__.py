"""Finance operators: DataFrame transformations that are independent of the data source.

Amounts are returned as exact decimals, and row order is not guaranteed. Where an operator takes
``by``, it lists the grouping columns that identify independent businesses; ``by=()`` treats the
input as a single group.
"""
